"""Rules for converting source attributes to map tags."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rules are compiled into the query plan, so ``MAX_RULES`` limits how many can be loaded.
PLACE_KEYS = ("addr:city", "addr:state", "addr:country")
MAX_RULES = 10_000

# Values of ``addrpt_src`` that mark points which are not postal addresses.
EXCLUDED_SOURCES = (
    "intersection",
    "Campus_bldg",
    "dpw_AddrPts",
    "lightrail",
    "subway_sta",
)

# Maps street type abbreviations to their full names.
STREET_TYPES = {
    "AL": "Alley",
    "ALY": "Alley",
    "AVE": "Avenue",
    "BLVD": "Boulevard",
    "CIR": "Circle",
    "CT": "Court",
    "DR": "Drive",
    "DWY": "Driveway",
    "GARTH": "Garth",
    "GLN": "Glen",
    "GRDNS": "Gardens",
    "HWY": "Highway",
    "LANE": "Lane",
    "LN": "Lane",
    "LNDG": "Landing",
    "MALL": "Mall",
    "MEWS": "Mews",
    "PASS": "Pass",
    "PATH": "Path",
    "PIKE": "Pike",
    "PKWY": "Parkway",
    "PL": "Place",
    "PLZ": "Plaza",
    "PT": "Point",
    "RD": "Road",
    "ROAD": "Road",
    "RUN": "Run",
    "SQ": "Square",
    "ST": "Street",
    "TER": "Terrace",
    "TERR": "Terrace",
    "WALK": "Walk",
    "WAY": "Way",
    "XING": "Crossing",
}

# Maps direction abbreviations to their full names.
DIRECTIONS = {"N": "North", "S": "South", "E": "East", "W": "West"}

# Corrections for names that simple capitalisation gets wrong.
NAME_FIXES = {
    "O'donnell": "O'Donnell",
    "Mcallister": "McAllister",
    "Mccabe": "McCabe",
    "Mcclean": "McClean",
    "Mccollough": "McCollough",
    "Mccomas": "McComas",
    "Mcculloh": "McCulloh",
    "Mccurley": "McCurley",
    "Mcdonogh": "McDonogh",
    "Mcelderry": "McElderry",
    "Mchenry": "McHenry",
    "Mckay": "McKay",
    "Mckean": "McKean",
    "Mckendree": "McKendree",
    "Mckewin": "McKewin",
    "Mcmechen": "McMechen",
    "Mcphail": "McPhail",
    "Mcteague": "McTeague",
    "Macbeth": "MacBeth",
    "MacTavish": "MacTavish",
    "Lasalle": "LaSalle",
    "St.": "Saint",
    "St Paul": "Saint Paul",
    "St Matthews": "Saint Matthews",
}


@dataclass(frozen=True)
class TagRules:
    """A rule set for formatting street names and tags.

    ``constants`` holds tags added to every street, such as ``addr:city``. Unmapped direction and street
    type codes are dropped from names unless ``keep_unknown_codes`` is set.
    """

    street_types: Mapping[str, str] = field(default_factory=STREET_TYPES.copy)
    directions: Mapping[str, str] = field(default_factory=DIRECTIONS.copy)
    name_fixes: Mapping[str, str] = field(default_factory=NAME_FIXES.copy)
    constants: Mapping[str, str] = field(default_factory=dict)
    keep_unknown_codes: bool = False

    def with_constants(self, tags: Mapping[str, str]) -> "TagRules":
        """Return a copy with ``tags`` merged into the constant tags."""
        return replace(self, constants={**self.constants, **tags})

    def with_place(self, city: str, state: str, country: str) -> "TagRules":
        """Return a copy with the city, state and country set as constant tags."""
        return self.with_constants(dict(zip(PLACE_KEYS, (city, state, country))))

    def require_place(self) -> "TagRules":
        """Return ``self``, or raise ``ValueError`` if the city, state or country is missing."""
        if missing := [key for key in PLACE_KEYS if not self.constants.get(key)]:
            raise ValueError(
                f"every street needs its place, but no value is given for {', '.join(missing)}"
            )
        return self


def _omit_keys(mapping: Mapping[str, str], *keys: str) -> dict[str, str]:
    return {key: value for key, value in mapping.items() if key not in keys}


# Rule sets for the import, the standalone address export and the centerline export.
BUILT_IN_RULES = {
    "import": TagRules(),
    "standalone": TagRules(street_types=_omit_keys(STREET_TYPES, "PKWY")),
    "centerline": TagRules(
        street_types=_omit_keys(STREET_TYPES, "PKWY"),
        name_fixes=_omit_keys(NAME_FIXES, "Macbeth", "MacTavish", "Lasalle"),
    ),
}


@dataclass(frozen=True)
class RoadRule:
    """Tagging rule for a road subtype: ``highway`` values by functional class, a default value and extra tags."""

    highway: str | None = None
    by_class: Mapping[str, str] = field(default_factory=dict)
    extra_tags: Mapping[str, str] = field(default_factory=dict)


# Highway tagging rules by road subtype code.
ROAD_RULES = {
    "STRALY": RoadRule("service", extra_tags={"service": "alley"}),
    "STREX": RoadRule(by_class={"INT": "motorway", "FWY": "trunk", "PART": "primary"}),
    "STRFIC": RoadRule("pedestrian"),
    "STRNDR": RoadRule("path"),
    "STRPRD": RoadRule(
        "residential",
        by_class={
            "PART": "primary",
            "MART": "secondary",
            "COLL": "tertiary",
            "LOC": "unclassified",
        },
    ),
    "STRR": RoadRule(
        by_class={
            "INT": "motorway_link",
            "FWY": "trunk_link",
            "PART": "primary_link",
            "MART": "secondary_link",
            "LOC": "tertiary_link",
        }
    ),
    "STRURB": RoadRule("track"),
    "STRTN": RoadRule("motorway", extra_tags={"tunnel": "yes"}),
    "STCLN": RoadRule("road", extra_tags={"note": "County Road"}),
}
UNKNOWN_ROAD = RoadRule("road")

_RULE_KINDS = {
    "street_type": "street_types",
    "direction": "directions",
    "name_fix": "name_fixes",
    "constant": "constants",
}


def rules_from_table(
    rules_df: DataFrame, rule_set: str, max_rules: int = MAX_RULES
) -> TagRules:
    """Load a rule set from a table with columns ``rule_set``, ``rule_kind``, ``source_text`` and ``target_text``."""
    rule_set_df = rules_df.filter(F.col("rule_set") == rule_set).select(
        "rule_kind", "source_text", "target_text"
    )
    rows = rule_set_df.take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(f"rule set {rule_set!r} has more than {max_rules} rules")
    mappings = {name: {} for name in _RULE_KINDS.values()}
    for kind, source, target in rows:
        if kind not in _RULE_KINDS:
            raise ValueError(
                f"rule set {rule_set!r} has a rule of unknown kind {kind!r}"
            )
        mappings[_RULE_KINDS[kind]][source] = target
    return TagRules(**mappings)
