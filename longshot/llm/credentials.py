"""Scanning texts for secrets, and linking the parts of a credential, in plain SQL functions.

Some finds are *strong* by themselves, such as a long value assigned to ``password``. Others are
everyday text on their own: a short password, a random-looking word, a user name, a host. These
*weak* ones are reported only where a secret stands near an identifier or an endpoint in the same
*scope*, which is a paragraph or a section of a configuration file.

Texts are read once and never shuffled; only the places of their finds are. Parts meet in an
interval join on cells of the text, so the work grows with the finds, not with their square.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longshot.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    temp_column_name,
    valid_utf8_text,
    with_findings,
)
from longshot.operators.keyed import join_lookup
from longshot.operators.reshape import with_computed
from longshot.session import materialize_iteration

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
_BOUNDARY = "boundary"
# The most code points between a secret and another part of its credential.
DEFAULT_MAX_DISTANCE = 200


class DetectionRule(NamedTuple):
    """What a part looks like and which ``role`` it plays. A match must also fit the ``check``."""

    name: str
    role: str
    pattern: str
    check: str | None = None


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}[A-Za-z0-9+/_.=-]"
# Stand-ins such as <password>, ${PASSWORD} and xxxx are no values.
_NOT_PLACEHOLDER = r"(?![<$%{*\[]|(?i:xxxx|your|change_?me|(?:none|null|true|false)\b))"
_VALUE_CHAR = r"""[^\s"',;&]"""
_TOKEN_CHAR = r"[A-Za-z0-9+/_-]"

STRONG_RULES = (
    DetectionRule(
        "assign", SECRET, f"{_SECRET_ASSIGNMENT}+", check=f"^{_SECRET_ASSIGNMENT}{{8}}"
    ),
    DetectionRule("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    DetectionRule("hex", SECRET, "[0-9a-f]{32,}"),
)
WEAK_RULES = (
    DetectionRule(
        "password",
        SECRET,
        rf"(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin|secret|token|key|auth)"
        rf"{_ASSIGNMENT_OPERATOR}{_NOT_PLACEHOLDER}{_VALUE_CHAR}{{4,}}"
        rf"|(?<=:)(?<=://[^\s:/@]{{1,64}}:){_NOT_PLACEHOLDER}[^\s/@]++(?=@)",
    ),
    DetectionRule(
        "random",
        SECRET,
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}})"
        rf"(?={_TOKEN_CHAR}*[0-9])(?={_TOKEN_CHAR}*[a-z])(?={_TOKEN_CHAR}*[A-Z]){_TOKEN_CHAR}+={{0,2}}",
    ),
    DetectionRule(
        "user",
        IDENTIFIER,
        r"(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:user|client|account|app|key)[_\x20]?id)"
        rf"{_ASSIGNMENT_OPERATOR}{_NOT_PLACEHOLDER}{_VALUE_CHAR}{{2,}}"
        r"|(?<=://)[^\s:/@]{1,64}(?=:[^\s/@]++@)",
    ),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        r"""(?<![A-Za-z0-9+])[A-Za-z][A-Za-z0-9+]{1,20}://[^\s"'<>/?#,;]+"""
        rf"|(?<![A-Za-z])(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_OPERATOR}"
        r"[A-Za-z0-9][A-Za-z0-9.-]++(?!://)(?::[0-9]+)?",
    ),
)
# A scope ends at an empty line, a [section] and a --- between YAML documents.
_SCOPE_BOUNDARY_RULE = DetectionRule(
    _BOUNDARY, _BOUNDARY, r"\n(?=[\x20\t\r]*+(?:\n|---|\[[\w\x20.-]{1,80}\]))"
)
_ALL_RULES = (*STRONG_RULES, *WEAK_RULES, _SCOPE_BOUNDARY_RULE)
_SCOPE_KEY = [*DOCUMENT_KEY, "scope"]
_SPAN_FIELDS = ("kind", "start", "end")
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def _matches(text: Column, number: int) -> Column:
    """One kind's leftmost matches, each with its ``length`` and the ``gap`` since the last."""
    kind = _ALL_RULES[number]

    def described(match: Column, before: Column) -> Column:
        fields = {
            "number": F.lit(number),
            "gap": F.length(before),
            "length": F.length(match),
            "passes": match.rlike(kind.check) if kind.check else F.lit(True),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern), 1, F.size(matches))
        return F.zip_with(
            matches, F.when(F.size(matches) > 0, gaps).otherwise(matches), described
        )

    found = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    return F.get(F.transform(F.array(found), located), 0)


def _scan(docs: DataFrame) -> DataFrame:
    """Each row's identity and ``matches``. A text without a secret or strong find is read once."""
    hint = "|".join(
        k.pattern for k in _ALL_RULES if k in STRONG_RULES or k.role == SECRET
    )
    text = F.col("text")
    suspects = with_computed(
        select_keyed_text(docs), text=F.when(text.rlike(hint), text)
    )
    matches = F.concat(*(_matches(text, number) for number in range(len(_ALL_RULES))))
    return materialize_iteration(
        suspects.select(
            *DOCUMENT_KEY, F.when(text.isNotNull(), matches).alias("matches")
        )
    )


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Every find with its place and ``scope``. A weak one within another find is left out."""
    matches = scanned.select(
        *DOCUMENT_KEY, F.posexplode("matches").alias("index", "match")
    )
    matches = (
        matches.select(*DOCUMENT_KEY, "index", "match.*")
        .distinct()
        .repartition(*DOCUMENT_KEY)
    )
    number, role = F.col("number"), F.col("role")
    so_far = Window.partitionBy(*DOCUMENT_KEY, "number").orderBy("index")
    placed = (
        matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .where("passes")
        .select(
            *DOCUMENT_KEY,
            number,
            F.get(F.lit([kind.name for kind in _ALL_RULES]), number).alias("kind"),
            F.get(F.lit([kind.role for kind in _ALL_RULES]), number).alias("role"),
            (number < len(STRONG_RULES)).alias("is_strong"),
            (F.col("end") - F.col("length")).alias("start"),
            "end",
        )
    )
    in_order = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", F.desc("end"), number)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # An endpoint covers nothing, as it may hold its own user and password.
    covered = F.max(F.when(role != ENDPOINT, F.col("end"))).over(before)
    scoped = placed.withColumns(
        {"scope": F.count_if(role == _BOUNDARY).over(before), "covered": covered}
    )
    stands_out = F.col("is_strong") | (F.coalesce("covered", F.lit(0)) < F.col("end"))
    return materialize_iteration(
        scoped.where((role != _BOUNDARY) & stands_out).drop("covered")
    )


def _link_credential_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Each ``secret`` that has a credential, with its nearest ``identifier`` and ``endpoint``."""

    def in_cells(rows: DataFrame, name: str, margin: int) -> DataFrame:
        bounds = (F.col("start") - margin, F.col("end") + margin)
        cells = F.sequence(*(F.floor(bound / (2 * reach + 64)) for bound in bounds))
        part = F.struct("start", "number", "end", "kind", "role").alias(name)
        return rows.select(*_SCOPE_KEY, part, F.explode(cells).alias("cell"))

    secret = F.col(SECRET)
    other = F.col("other")
    is_secret = F.col("role") == SECRET
    secrets = in_cells(parts.where(is_secret), SECRET, reach)
    others = in_cells(parts.where(~is_secret), "other", 0).hint("merge")
    apart = F.greatest(
        other["start"] - secret["end"], secret["start"] - other["end"], F.lit(0)
    )
    nearest = (
        F.min_by(other, F.when(other["role"] == role, F.struct(apart, other))).alias(
            role
        )
        for role in (IDENTIFIER, ENDPOINT)
    )
    pairs = join_lookup(secrets, others, [*_SCOPE_KEY, "cell"], "inner").where(
        apart <= reach
    )
    # Links are full of random-looking words, so an endpoint alone does not make one a secret.
    is_credential = (secret["kind"] != "random") | F.isnotnull(IDENTIFIER)
    return pairs.groupBy(*DOCUMENT_KEY, SECRET).agg(*nearest).where(is_credential)


def _select_reportable_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The strong finds and the members of credentials; a part may stand more than once."""
    members = F.array_compact(F.array(SECRET, IDENTIFIER, ENDPOINT))
    linked = _link_credential_parts(parts, reach).select(
        *DOCUMENT_KEY, F.inline(members)
    )
    return linked.unionByName(parts.where("is_strong").select(*linked.columns))


def _span_struct(part: Column) -> Column:
    return F.when(
        part.isNotNull(), F.struct(*(part[name].alias(name) for name in _SPAN_FIELDS))
    )


def find_credentials(docs: DataFrame, reach: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """``doc_id`` and the spans ``secret``, ``identifier`` and ``endpoint`` of each credential.

    A secret takes the nearest of each in its scope, within ``reach`` code points, and the earlier
    on a tie. One of the two may be null, but a merely ``random`` word needs its identifier.
    Repeated rows count once; otherwise odd rows fare as in ``find_secrets``.
    """
    roles = (
        _span_struct(F.col(role)).alias(role) for role in (SECRET, IDENTIFIER, ENDPOINT)
    )
    return _link_credential_parts(_extract_candidates(_scan(docs)), reach).select(
        "doc_id", *roles
    )


def find_secrets(docs: DataFrame, reach: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end): all strong finds and parts of ``credentials``.

    Places count code points, and the end is exclusive. Spans are ordered by start, and on a tie as
    their kinds are listed. Within a kind, matches are leftmost and do not overlap.

    Texts of any length are read whole, and null or empty ones have no spans. A null ``doc_id`` is
    kept, rows that share one are judged each by its own text, repeated rows stay repeated, an empty
    table gives no rows, and other columns are ignored.
    """
    scanned = _scan(docs)
    reported = _select_reportable_parts(_extract_candidates(scanned), reach)
    in_order = F.sort_array(F.collect_set(F.struct("start", "number", "end", "kind")))
    spans = reported.groupBy(*DOCUMENT_KEY).agg(
        F.transform(in_order, _span_struct).alias("spans")
    )
    found = join_lookup(
        scanned.select(*DOCUMENT_KEY), spans.hint("merge"), DOCUMENT_KEY
    )
    return found.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _cuts(reported: DataFrame) -> DataFrame:
    """The ``gaps`` of a text that stay, each before a mask, and the start of its ``tail``."""
    in_order = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "start", F.desc("end"), "number"
    )
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    since, start = F.col("since"), F.col("start")
    gap = F.when(since <= start, F.struct(since, start, "kind"))
    return (
        reported.withColumn("since", F.coalesce(covered, F.lit(0)))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
        )
    )


def _mask_spans(text: Column, cuts: Column) -> Column:
    """The text is cut as UTF-32, where a place is found without counting from the start."""

    def rewritten(wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = F.substring(
                wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # Decoding swallows one leading mark, which must not be the text's own.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), piece), "UTF-32")

        def with_mask(gap: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(gap["kind"]), F.lit("]"))
            return F.concat(between(gap["since"], gap["start"]), mask)

        head = F.array_join(F.transform(cuts["gaps"], with_mask), "")
        return F.concat(head, between(cuts["tail"], F.length(wide) / 4))

    return F.get(F.transform(F.array(F.encode(text, "UTF-32")), rewritten), 0)


def redact(docs: DataFrame, reach: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """``docs`` with a mask such as ``[PASSWORD]`` in place of each span of ``find_secrets``.

    Spans that overlap share one mask: that of the earliest, then of the longest, then of the kind
    listed first. Every row stays, repeated ones and those with nulls too, and a text without spans
    is untouched. A rewritten text's ``n_chars`` follows it; all other columns stay as they are.
    """
    cuts = materialize_iteration(
        _cuts(_select_reportable_parts(_extract_candidates(_scan(docs)), reach))
    )
    name = temp_column_name("cuts")
    numbers = cuts.agg(F.sum(4 * (F.size("gaps") + 1))).first()[0] or 0
    has_spans = F.isnotnull(name)
    rows = with_findings(docs, cuts, name, numbers).withColumn(
        "text",
        F.when(has_spans, _mask_spans(valid_utf8_text(), F.col(name))).otherwise(
            F.col("text")
        ),
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn(
            "n_chars", F.when(has_spans, length).otherwise(F.col("n_chars"))
        )
    return rows.drop(name)
