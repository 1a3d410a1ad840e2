"""Column expressions for strings and tag maps."""

import string
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import bind, string_map_literal

TAGS_TYPE = "map<string,string>"
PAIRS_TYPE = "array<struct<k:string,v:string>>"

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(value: Column | str) -> Column:
    """Cast to string, trim Unicode whitespace and replace null with ''."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_words(*parts: Column) -> Column:
    """Concatenate the parts with single spaces, skipping nulls and empty strings."""
    return F.array_join(F.array_remove(F.array(*parts), ""), " ")


def capitalize_words(text: Column) -> Column:
    """Collapse whitespace, uppercase the first character of each word and lowercase the rest."""

    def capitalize(word: Column) -> Column:
        return F.concat(
            F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0), capitalize
        ),
        " ",
    )


def replace_substrings(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace literal substrings in a single left-to-right pass, preferring the longest match.

    The text is split on the matches, so one replacement is never applied to the output of another.
    """
    if not replacements:
        return text
    longest_first = sorted(replacements, key=len, reverse=True)
    pattern = F.lit(
        "|".join(
            "\\Q" + source.replace("\\E", "\\E\\\\E\\Q") + "\\E"
            for source in longest_first
        )
    )
    lookup = string_map_literal(replacements)

    def replace(source: Column) -> Column:
        unmatched_parts = F.split(source, pattern)
        matches = F.regexp_extract_all(source, pattern, 0)
        parts = F.zip_with(
            unmatched_parts,
            matches,
            lambda prefix, match: F.concat_ws(
                "", prefix, F.try_element_at(lookup, match)
            ),
        )
        return F.when(F.rlike(source, pattern), F.array_join(parts, "")).otherwise(
            source
        )

    return bind(text, replace)


def empty_tags() -> Column:
    """Return an empty tag map."""
    return string_map_literal({})


def non_null_tags(tags: Mapping[str, Column]) -> Column:
    """Build a tag map from the given columns, dropping null values."""
    entries = [item for key, value in tags.items() for item in (F.lit(key), value)]
    return F.map_filter(F.create_map(*entries), lambda _, value: value.isNotNull())


def with_tag(tags: Column, key: str, value: Column) -> Column:
    """Set ``key`` to ``value`` in the tag map, overwriting any existing value."""
    return F.map_concat(
        F.map_filter(tags, lambda tag_key, _: tag_key != key),
        F.create_map(F.lit(key), value),
    )


def rename_tags(tags: Column, rename_key: Callable[[Column], Column]) -> Column:
    """Apply ``rename_key`` to each tag key, keeping the last entry for any duplicate keys."""

    def deduplicate(keys: Column) -> Column:
        entries = F.arrays_zip(keys, F.map_values(tags))
        deduplicated = F.filter(
            entries,
            lambda _, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), keys[i]),
        )
        return F.map_from_entries(deduplicated)

    return bind(F.transform(F.map_keys(tags), lambda key: rename_key(key)), deduplicate)


def pairs_to_tags(pairs: Column) -> Column:
    """Convert key-value pairs to a tag map, trimming values and replacing nulls with ''."""
    return F.map_from_arrays(
        pairs["k"], F.transform(pairs["v"], lambda value: trimmed(value))
    )


def columns_to_pairs(column_names: Iterable[str]) -> Column:
    """Convert the given columns to an array of (name, value) structs."""
    pairs = [
        F.struct(F.lit(name), F.col(f"`{name}`").cast("string"))
        for name in column_names
    ]
    return F.array(*pairs).cast(PAIRS_TYPE)


def tags_as_text(tags: Column) -> Column:
    """Format tags as pipe-delimited ``k=v`` entries, sorted by key in code point order."""
    entries = F.sort_array(F.map_entries(tags))
    return F.array_join(
        F.transform(
            entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
        ),
        "|",
    )
