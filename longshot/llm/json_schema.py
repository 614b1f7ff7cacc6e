"""Validate JSON values against per-row JSON Schemas using built-in Spark SQL functions.

The keywords in ``_SUPPORTED_KEYWORDS`` are validated at any depth. A ``$ref`` must point within the
same schema, and ``pattern`` uses Java regex syntax. A constraint that cannot be checked is reported
as an error, such as ``$:unchecked_if``. Annotations, including ``format``, are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from longshot.functions.documents import json_number

# Maximum nesting depth accepted by Spark's JSON parser.
_MAX_JSON_DEPTH = 1000
_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_SUPPORTED_KEYWORDS = {
    **dict.fromkeys(
        ("type", "const", "exclusiveMinimum", "exclusiveMaximum"), "variant"
    ),
    **dict.fromkeys(("items", "additionalProperties", "not"), "variant"),
    **dict.fromkeys(("enum", "prefixItems", "allOf", "anyOf", "oneOf"), _ARRAY),
    **dict.fromkeys(("minimum", "maximum", "multipleOf"), "double"),
    **dict.fromkeys(("minLength", "maxLength", "minItems", "maxItems"), "long"),
    **dict.fromkeys(("minProperties", "maxProperties"), "long"),
    **dict.fromkeys(("pattern", "$ref"), "string"),
    "uniqueItems": "boolean",
    "properties": _OBJECT,
    "required": "array<string>",
}
# The remaining constraint keywords from JSON Schema 2020-12 and earlier drafts.
_UNSUPPORTED_KEYWORDS = (
    "$dynamicRef",
    "$recursiveRef",
    "additionalItems",
    "contains",
    "dependencies",
    "dependentRequired",
    "dependentSchemas",
    "if",
    "patternProperties",
    "propertyNames",
    "unevaluatedItems",
    "unevaluatedProperties",
)
# A single cast extracts all of a schema's keywords. Missing or uncastable keywords become null.
_KEYWORD_TYPES = _SUPPORTED_KEYWORDS | dict.fromkeys(_UNSUPPORTED_KEYWORDS, "variant")
_KEYWORDS_SCHEMA = f"struct<{', '.join(f'`{name}`: {dtype}' for name, dtype in _KEYWORD_TYPES.items())}>"

# An error inside a combinator (anyOf, oneOf, not) only fails one branch. Each check therefore
# records its branch in the "trial" field: "<combinator id>/<branch index>", or empty for the root.
_ROOT_BRANCH = ""
_ERRORS_SCHEMA = "array<struct<trial: string, text: string>>"
_COMBINATORS_SCHEMA = (
    "array<struct<id: string, keyword: string, size: int, trial: string, path: string>>"
)


def json_type(value: Column) -> Column:
    """Return a variant's JSON Schema type name. Whole numbers are reported as ``integer``."""
    first_char = F.left(F.to_json(value), F.lit(1))
    number = F.try_variant_get(value, "$", "double")
    type_by_char = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
    }
    mapped_type = F.try_element_at(
        F.create_map(*(F.lit(x) for p in type_by_char.items() for x in p)), first_char
    )
    numeric_type = F.when(number % 1 == 0, "integer").when(number.isNotNull(), "number")
    return F.coalesce(mapped_type, numeric_type, F.when(value.isNotNull(), "null"))


def _concat_arrays(*arrays: Column) -> Column:
    return F.concat(*(F.coalesce(array, F.array()) for array in arrays))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(F.lit(field).alias(name) for name, field in fields.items()))


def _build_check(
    path: Column, value: Column, schema: Column, branch: Column, visited_refs=None
) -> Column:
    """Pair a value with a schema, tracking the references already visited for that value."""
    visited_refs = (
        F.array().cast("array<string>") if visited_refs is None else visited_refs
    )
    return _named_struct(
        path=path, value=value, schema=schema, trial=branch, followed=visited_refs
    )


def _build_node(check: Column, root_schema: Column) -> Column:
    """Add the value's ``kind``, the schema's ``keywords`` and the ``$ref`` target to a check."""

    def resolve_token(schema: Column, token: Column) -> Column:
        key = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        element = F.get(F.try_variant_get(schema, "$", _ARRAY), key.try_cast("int"))
        return F.coalesce(F.try_variant_get(schema, "$", _OBJECT)[key], element)

    pointer = F.split(F.try_variant_get(check["schema"], '$["$ref"]', "string"), "/")
    target = F.aggregate(
        F.slice(pointer, 2, F.size(pointer)), root_schema, resolve_token
    )
    return (
        check.withField("kind", json_type(check["value"]))
        .withField(
            "keywords", F.try_variant_get(check["schema"], "$", _KEYWORDS_SCHEMA)
        )
        .withField("target", F.when(F.get(pointer, 0) == "#", target))
    )


def _canonicalize(value: Column) -> Column:
    """Return a canonical string for equality checks, normalising the notation of numbers."""
    number = F.try_variant_get(value, "$", "double")
    integer_text = F.when(
        number % 1 == 0, F.try_variant_get(value, "$", "long").cast("string")
    )
    is_number = json_number(value).isNotNull()
    return F.when(is_number, F.coalesce(integer_text, number.cast("string"))).otherwise(
        F.to_json(value)
    )


def _can_follow_ref(node: Column) -> Column:
    """Return whether the node's ``$ref`` resolves and does not form a cycle."""
    is_cycle = F.array_contains(node["followed"], node["keywords"]["$ref"])
    return node["target"].isNotNull() & ~is_cycle


def _local_errors(node: Column) -> Column:
    """Return a node's validation errors without descending into child values or subschemas."""
    kind, keywords = node["kind"], node["keywords"]

    def cast_value(dtype: str, *kinds: str) -> Column:
        return F.when(kind.isin(*kinds), F.try_variant_get(node["value"], "$", dtype))

    def build_errors(suffixes: Column, branch: Column | str) -> Column:
        return F.transform(
            suffixes,
            lambda suffix: _named_struct(trial=branch, text=F.concat(path, suffix)),
        )

    def collect_error_codes(prefix: str, conditions: dict[str, Column]) -> Column:
        codes = (
            F.when(condition, prefix + name) for name, condition in conditions.items()
        )
        return F.array_compact(F.array(*codes))

    path = node["path"]
    types = keywords["type"]
    pattern = keywords["pattern"]
    types = F.coalesce(
        types.try_cast("array<string>"), F.array(types.try_cast("string"))
    )
    number = cast_value("double", "integer", "number")
    text = cast_value("string", "string")
    items = cast_value(_ARRAY, "array")
    canonical = _canonicalize(node["value"])
    keys = F.map_keys(cast_value(_OBJECT, "object"))
    n_items = F.array_size(items)
    n_distinct = F.array_size(F.array_distinct(F.transform(items, _canonicalize)))
    quotient = F.when(keywords["multipleOf"] > 0, number / keywords["multipleOf"])
    # An invalid regex would fail the job, so test it with try_reflect, which returns null instead.
    regex_probe = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit("")
    )
    is_valid_regex = F.when(pattern.isNotNull(), regex_probe.isNotNull())
    # Most keywords are null. Keeping them on the left short-circuits the cast of the value.
    violations = {
        "not_allowed": keywords.isNull() & (F.to_json(node["schema"]) == "false"),
        "type": ~F.exists(
            types, lambda t: (t == kind) | (t == "number") & (kind == "integer")
        ),
        "enum": ~F.exists(
            keywords["enum"], lambda option: _canonicalize(option) == canonical
        ),
        "const": F.when(
            keywords["const"].isNotNull(), _canonicalize(keywords["const"]) != canonical
        ),
        "minimum": keywords["minimum"] > number,
        "maximum": keywords["maximum"] < number,
        "exclusiveMinimum": json_number(keywords["exclusiveMinimum"]) >= number,
        "exclusiveMaximum": json_number(keywords["exclusiveMaximum"]) <= number,
        "multipleOf": F.abs(quotient - F.rint(quotient)) > 1e-15 * F.abs(quotient),
        "minLength": keywords["minLength"] > F.length(text),
        "maxLength": keywords["maxLength"] < F.length(text),
        "pattern": F.when(is_valid_regex, ~F.regexp_like(text, pattern)),
        "minItems": keywords["minItems"] > n_items,
        "maxItems": keywords["maxItems"] < n_items,
        "uniqueItems": F.when(keywords["uniqueItems"], n_distinct < n_items),
        "minProperties": keywords["minProperties"] > F.array_size(keys),
        "maxProperties": keywords["maxProperties"] < F.array_size(keys),
    }
    unchecked = {name: keywords[name].isNotNull() for name in _UNSUPPORTED_KEYWORDS} | {
        "pattern": ~is_valid_regex,
        "$ref": keywords["$ref"].isNotNull() & ~_can_follow_ref(node),
        "items": keywords["items"].try_cast(_ARRAY).isNotNull(),
    }
    missing = F.array_except(F.array_compact(keywords["required"]), keys)
    missing = F.transform(missing, lambda name: F.format_string(".%s:required", name))
    return F.concat(
        build_errors(
            _concat_arrays(collect_error_codes(":", violations), missing), node["trial"]
        ),
        build_errors(collect_error_codes(":unchecked_", unchecked), _ROOT_BRANCH),
    )


def _options(node: Column) -> dict[str, Column]:
    """Map each combinator keyword to its subschemas, or to null if the node does not use it."""
    keywords = node["keywords"]
    negated = F.when(keywords["not"].isNotNull(), F.array(keywords["not"]))
    return {"anyOf": keywords["anyOf"], "oneOf": keywords["oneOf"], "not": negated}


def _node_combinators(node: Column, node_id: Column) -> Column:
    def build_combinator(keyword: str, subschemas: Column) -> Column:
        fields = {
            "id": F.concat(node_id, F.lit(keyword)),
            "keyword": keyword,
            "size": F.size(subschemas),
        }
        return F.when(
            subschemas.isNotNull(),
            _named_struct(**fields, trial=node["trial"], path=node["path"]),
        )

    return F.array_compact(
        F.array(*(build_combinator(*item) for item in _options(node).items()))
    )


def _child_checks(node: Column, node_id: Column) -> Column:
    """Build checks for a value's properties and elements, and for the value against subschemas."""
    path = node["path"]
    keywords = node["keywords"]
    branch = node["trial"]

    def build_property_check(entry: Column) -> Column:
        schema = F.coalesce(
            keywords["properties"][entry["key"]], keywords["additionalProperties"]
        )
        return _build_check(
            F.concat(path, F.lit("."), entry["key"]), entry["value"], schema, branch
        )

    def build_element_check(value: Column, index: Column) -> Column:
        schema = F.coalesce(F.get(keywords["prefixItems"], index), keywords["items"])
        element_path = F.concat(path, F.lit("["), index.cast("string"), F.lit("]"))
        return _build_check(element_path, value, schema, branch)

    def build_subschema_check(
        schema: Column, child_branch: Column, visited_refs: Column = node["followed"]
    ) -> Column:
        return _build_check(path, node["value"], schema, child_branch, visited_refs)

    def build_branch_checks(keyword: str, subschemas: Column) -> Column:
        combinator_id = F.concat(node_id, F.lit(keyword))
        return F.transform(
            subschemas,
            lambda schema, i: build_subschema_check(
                schema, F.concat_ws("/", combinator_id, i)
            ),
        )

    ref_check = build_subschema_check(
        node["target"], branch, F.array_append(node["followed"], keywords["$ref"])
    )
    checks = _concat_arrays(
        F.transform(
            F.map_entries(F.try_variant_get(node["value"], "$", _OBJECT)),
            build_property_check,
        ),
        F.transform(F.try_variant_get(node["value"], "$", _ARRAY), build_element_check),
        F.transform(
            keywords["allOf"], lambda schema: build_subschema_check(schema, branch)
        ),
        F.when(_can_follow_ref(node), F.array(ref_check)),
        *(build_branch_checks(*item) for item in _options(node).items()),
    )
    return F.filter(checks, lambda check: check["schema"].isNotNull())


def _resolve_combinator(faults: Column, choice: Column) -> Column:
    """Append an error to ``faults`` if the combinator has the wrong number of passing branches."""
    prefix = F.concat(choice["id"], F.lit("/"))
    failed_branches = F.array_distinct(
        F.filter(faults["trial"], lambda branch: branch.startswith(prefix))
    )
    n_passed = choice["size"] - F.size(failed_branches)
    keyword = choice["keyword"]
    is_valid = F.when(keyword == "anyOf", n_passed > 0).when(
        keyword == "oneOf", n_passed == 1
    )
    error = _named_struct(
        trial=choice["trial"], text=F.concat_ws(":", choice["path"], keyword)
    )
    return F.when(is_valid.otherwise(n_passed == 0), faults).otherwise(
        F.concat(faults, F.array(error))
    )


def schema_errors(value: Column, schema: Column) -> Column:
    """The sorted breaches of a schema, such as ``$.days:maximum``. Both arguments are variants.

    Checks are made level by level. The choices met on the way are then settled, deepest first.
    """

    def validate_level(acc: Column, depth: Column) -> Column:
        def flat_map_nodes(func) -> Column:
            def apply_with_id(node: Column, index: Column) -> Column:
                return func(node, F.concat_ws(".", depth, index))

            return F.flatten(F.transform(acc["level"], apply_with_id))

        next_state = _named_struct(
            level=F.transform(
                flat_map_nodes(_child_checks), lambda check: _build_node(check, schema)
            ),
            faults=F.concat(
                acc["faults"], F.flatten(F.transform(acc["level"], _local_errors))
            ),
            choices=F.concat(flat_map_nodes(_node_combinators), acc["choices"]),
        )
        return F.when(F.size(acc["level"]) > 0, next_state).otherwise(acc)

    def collect_errors(acc: Column) -> Column:
        errors = F.aggregate(acc["choices"], acc["faults"], _resolve_combinator)
        root_errors = F.filter(errors, lambda error: error["trial"] == _ROOT_BRANCH)
        return F.sort_array(F.array_distinct(root_errors["text"]))

    def count_matches(document: Column, pattern: str) -> Column:
        return F.regexp_count(F.to_json(document), F.lit(pattern))

    root_checks = F.array(_build_check(F.lit("$"), value, schema, F.lit(_ROOT_BRANCH)))
    initial_state = _named_struct(
        level=F.transform(root_checks, lambda check: _build_node(check, schema)),
        faults=F.array().cast(_ERRORS_SCHEMA),
        choices=F.array().cast(_COMBINATORS_SCHEMA),
    )
    # Bound the traversal depth: a path visits each schema object (counted by its opening brace) at
    # most once or, with $ref, at most once per nesting level of the value.
    max_depth = F.least(count_matches(value, r"[{\[]"), F.lit(_MAX_JSON_DEPTH)) + 2
    max_visits = F.when(count_matches(schema, r'"\$ref"') > 0, max_depth).otherwise(1)
    levels = F.sequence(F.lit(0), count_matches(schema, r"\{") * max_visits)
    return _concat_arrays(
        F.aggregate(levels, initial_state, validate_level, collect_errors)
    )
