"""Column expressions that convert address and road attributes to map tags.

Fields are read through a ``FieldResolver``, so the same rules apply to DataFrame columns
(the default) and to the attribute map passed to a translation.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import first_matching_label, string_map_literal
from lotline.functions.rules import (
    EXCLUDED_SOURCES,
    ROAD_RULES,
    UNKNOWN_ROAD,
    RoadRule,
    TagRules,
)
from lotline.functions.text import (
    capitalize_words,
    join_words,
    null_if_empty,
    replace_substrings,
    trimmed,
)

FieldResolver = Callable[[str], Column]
"""Resolves a field name to a trimmed, non-null string column."""

ADDRESS_FIELDS = ["addr_numbe", "addr_frac", "st_dir", "st_name", "st_type", "zip_code"]
CENTERLINE_FIELDS = ["block_num", "dirpre", "feanme", "featype", "dirsuf"]
STATUS_KEPT = "kept"


def address_validation_checks(
    excluded_sources: Iterable[str] = EXCLUDED_SOURCES,
) -> dict[str, Column]:
    """Return the predicates an address must pass for import, by rejection reason. All support Parquet pushdown."""
    source = F.col("addrpt_src")
    return {
        "source": source.isNotNull() & ~source.isin(list(excluded_sources)),
        "full_addr": F.col("full_addr").isNotNull() & (F.col("full_addr") != "0"),
        "unit": F.col("addr_unit").isNull(),
        "no_number": F.col("addr_numbe").isNotNull(),
        "no_street": F.col("st_name").isNotNull(),
    }


def address_validation_status(
    excluded_sources: Iterable[str] = EXCLUDED_SOURCES,
) -> Column:
    """Return 'kept' if the address passes validation, otherwise the first rejection reason."""
    failure_cases = [
        (~check, reason)
        for reason, check in address_validation_checks(excluded_sources).items()
    ]
    return first_matching_label(*failure_cases, otherwise=STATUS_KEPT)


def expand_code(code: Column, lookup: Mapping[str, str]) -> Column:
    """Expand a code using a case-sensitive lookup. Unknown codes return null."""
    return F.try_element_at(string_map_literal(lookup), code)


def normalize_street_name(name: Column, rules: TagRules) -> Column:
    """Capitalise the base street name and correct known misspellings."""
    return replace_substrings(capitalize_words(name), rules.name_fixes)


def street_name(
    direction: Column, name: Column, street_type: Column, rules: TagRules
) -> Column:
    """Build a full street name from the expanded direction, normalised base name and expanded street type."""
    prefix = _expand_code_with_fallback(direction, rules.directions, rules)
    suffix = _expand_code_with_fallback(street_type, rules.street_types, rules)
    return join_words(prefix, normalize_street_name(name, rules), suffix)


def address_street(rules: TagRules, field: FieldResolver = trimmed) -> Column:
    """Return the full street name of an address, or null if ``st_name`` is blank."""
    return F.when(
        field("st_name") != "",
        street_name(field("st_dir"), field("st_name"), field("st_type"), rules),
    )


def house_number(field: FieldResolver = trimmed, keep_blank: bool = False) -> Column:
    """Return the house number and fraction. Null for 0 (unknown), and for a blank number unless ``keep_blank``."""
    null_values = ["0"] if keep_blank else ["", "0"]
    return F.when(
        ~field("addr_numbe").isin(null_values),
        join_words(field("addr_numbe"), field("addr_frac")),
    )


def address_parts(
    rules: TagRules, field: FieldResolver = trimmed, keep_blank_number: bool = False
) -> dict[str, Column]:
    """Return the ``housenumber``, ``street`` and ``postcode`` columns, with null for missing values."""
    return {
        "housenumber": house_number(field, keep_blank_number),
        "street": address_street(rules, field),
        "postcode": null_if_empty(field("zip_code")),
    }


def address_tags(
    rules: TagRules, field: FieldResolver = trimmed, keep_blank_number: bool = False
) -> dict[str, Column]:
    """Return the ``addr:*`` tag columns by key. Constant tags are set only if the address has a street."""
    tags = {
        f"addr:{name}": value
        for name, value in address_parts(rules, field, keep_blank_number).items()
    }
    has_street = field("st_name") != ""
    return tags | {
        key: F.when(has_street, value) for key, value in rules.constants.items()
    }


def centerline_name(rules: TagRules, field: FieldResolver = trimmed) -> Column:
    """Return a street segment's full name including the direction suffix, or '' if it is unnamed."""
    name = street_name(field("dirpre"), field("feanme"), field("featype"), rules)
    return join_words(
        name, _expand_code_with_fallback(field("dirsuf"), rules.directions, rules)
    )


def road_tags(
    field: FieldResolver = trimmed, rules: Mapping[str, RoadRule] = ROAD_RULES
) -> dict[str, Column]:
    """Return the ``highway`` and extra tag columns by key, derived from the road subtype and functional class."""
    subtype = field("subtype")
    road_class = field("sha_class")
    highway = F.lit(UNKNOWN_ROAD.highway)
    extra_tag_lookups: dict[str, dict[str, str]] = {}
    for code, rule in rules.items():
        highway_value = F.coalesce(
            expand_code(road_class, rule.by_class), F.lit(rule.highway)
        )
        highway = F.when(subtype == code, highway_value).otherwise(highway)
        for key, tag_value in rule.extra_tags.items():
            extra_tag_lookups.setdefault(key, {})[code] = tag_value
    return {"highway": highway} | {
        key: expand_code(subtype, lookup) for key, lookup in extra_tag_lookups.items()
    }


def centerline_tags(
    rules: TagRules, field: FieldResolver = trimmed
) -> dict[str, Column]:
    """Return the tags set on every street segment, even when their values are empty."""
    constants = {key: F.lit(value) for key, value in rules.constants.items()}
    return constants | {
        "note:blocknumber": field("block_num"),
        "name": centerline_name(rules, field),
    }


def _expand_code_with_fallback(
    code: Column, lookup: Mapping[str, str], rules: TagRules
) -> Column:
    expanded = expand_code(code, lookup)
    return F.coalesce(expanded, code) if rules.keep_unknown_codes else expanded
