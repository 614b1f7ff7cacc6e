"""Seed lookup tables for a new data directory, covering Europe's top five leagues."""

from longshot.schemas import INPUT_TABLES
from longshot.sources.dataset import Dataset

# League key, name in the fixture feed, competition on the odds site, and country in its URLs.
LEAGUES = [
    ("epl", "EPL", "premier-league", "england"),
    ("laliga", "LaLiga", "laliga", "spain"),
    ("seriea", "SerieA", "serie-a", "italy"),
    ("ligue1", "Ligue1", "ligue-1", "france"),
    ("bundesliga", "Bundesliga", "bundesliga", "germany"),
]

# Maps team names in these leagues from the fixture feed's spelling to the odds site's.
TEAM_ALIASES = {
    "Manchester United": "Manchester Utd",
    "Nottingham Forest": "Nottingham",
    "Hull City": "Hull",
    "Stoke City": "Stoke",
    "Bayern München": "Bayern Munich",
    "SC Freiburg": "Freiburg",
    "VfL Bochum": "Bochum",
    "Vfl Bochum": "Bochum",
    "1899 Hoffenheim": "Hoffenheim",
    "VfB Stuttgart": "Stuttgart",
    "FSV Mainz 05": "Mainz",
    "1.FC Köln": "FC Koln",
    "FC Augsburg": "Augsburg",
    "FC St. Pauli": "St. Pauli",
    "SV Darmstadt 98": "Darmstadt",
    "SC Paderborn 07": "Paderborn",
    "FC Nurnberg": "Nurnberg",
    "Hannover 96": "Hannover",
    "Fortuna Dusseldorf": "Dusseldorf",
    "SpVgg Greuther Furth": "Greuther Furth",
    "Borussia Mönchengladbach": "B. Monchengladbach",
    "Borussia Monchengladbach": "B. Monchengladbach",
    "Borussia Dortmund": "Dortmund",
    "FC Schalke 04": "Schalke",
    "FC Kaiserslautern": "Kaiserslautern",
    "Eintracht Braunschweig": "Braunschweig",
    "FC Ingolstadt 04": "Ingolstadt",
    "VfL Wolfsburg": "Wolfsburg",
    "1. FC Heidenheim": "Heidenheim",
    "FC Heidenheim": "Heidenheim",
    "Real Betis": "Betis",
    "Athletic Club": "Ath Bilbao",
    "Deportivo La Coruna": "Dep. La Coruna",
    "Cadiz": "Cadiz CF",
    "Oviedo": "R. Oviedo",
    "Sporting Gijon": "Gijon",
    "Hércules": "Hercules",
    "Atletico Madrid": "Atl. Madrid",
    "Stade Brestois 29": "Brest",
    "Paris Saint Germain": "PSG",
    "Saint Etienne": "St Etienne",
    "Arles": "Arles-Avignon",
    "Clermont Foot": "Clermont",
    "Ajaccio": "AC Ajaccio",
    "Estac Troyes": "Troyes",
    "Gazelec FC Ajaccio": "GFC Ajaccio",
    "SC Bastia": "Bastia",
    "Evian TG": "Thonon-Evian",
    "Robur Siena": "Siena",
}


def write_missing_lookups(dataset: Dataset) -> list[str]:
    """Seed any lookup tables missing from the dataset and return their names."""
    seed_data = {
        "leagues": LEAGUES,
        "team_aliases": list(TEAM_ALIASES.items()),
        "bookmakers": [],
    }
    missing_tables = [name for name in seed_data if not dataset.has(name)]
    for name in missing_tables:
        df = dataset.spark.createDataFrame(seed_data[name], INPUT_TABLES[name])
        df.coalesce(1).write.save(dataset.path(name), dataset.file_format)
    return missing_tables
