"""Reports on street names and centerlines, for validating translation rules before use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import compute_once, first_matching_label, record
from lotline.functions.rules import TagRules
from lotline.functions.tags import (
    address_parts,
    centerline_name,
    normalize_street_name,
    road_tags,
    street_name,
)
from lotline.functions.text import capitalize_words, trimmed
from lotline.operators.conflation import filter_importable_addresses
from lotline.operators.overlay import line_networks
from lotline.operators.skew import lookup, with_group_aggregates
from lotline.operators.streets import nearest_line, similar_names
from lotline.sources.tables import read_rules, read_table

SEARCH_RADIUS_FT = 200.0

_PUNCTUATION_MARKS = {"apostrophe": "'", "hyphen": "-", "period": "."}
_RULE_SETS = ["import", "standalone", "centerline"]


def classify_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highway tags of every centerline, one column per tag."""
    tagged = read_table(spark, data_dir, "centerlines").withColumns(road_tags())
    return tagged.select("gid", "highway", "service", "tunnel", "note")


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centerline with its connected component. Small components indicate disconnected segments."""
    lines = read_table(spark, data_dir, "centerlines").filter(
        G.has_geometry(F.col("geom"))
    )
    lines = line_networks(
        lines.select("gid", "geom", G.length(F.col("geom")).alias("length"))
    )
    aggregates = {
        "component_id": F.min("gid"),
        "segments": F.count("*"),
        "length_ft": F.sum("length"),
    }
    return with_group_aggregates(lines, ["network"], ["gid"], **aggregates).select(
        "gid", *aggregates
    )


def street_name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw street with its name under each rule set, and whether those names differ."""

    def read_streets(table: str, *fields: str) -> DataFrame:
        df = read_table(spark, data_dir, table).select(
            *map(trimmed, fields), F.lit(table == "raw_addresses")
        )
        return df.toDF("raw_dir", "raw_name", "raw_type", "is_address")

    raw_columns = [F.col("raw_dir"), F.col("raw_name"), F.col("raw_type")]
    streets = read_streets("raw_addresses", "st_dir", "st_name", "st_type").union(
        read_streets("centerlines", "dirpre", "feanme", "featype")
    )
    counts = [
        F.count_if("is_address").alias("addresses"),
        F.count_if(~F.col("is_address")).alias("segments"),
    ]
    names = {
        f"{rule_set}_name": street_name(
            *raw_columns, read_rules(spark, data_dir, rule_set)
        )
        for rule_set in _RULE_SETS
    }
    translated = (
        streets.filter(F.col("raw_name") != "")
        .groupBy(*raw_columns)
        .agg(*counts)
        .withColumns(names)
    )
    return translated.withColumn("differs", F.least(*names) != F.greatest(*names))


def audit_name_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street names with an apostrophe, hyphen or period, which may be capitalised incorrectly."""
    name = F.col("st_name")
    addresses = read_table(spark, data_dir, "raw_addresses").withColumns(
        {field: trimmed(field) for field in ("st_name", "st_type")}
    )
    marks = F.array_compact(
        F.array(
            *[
                F.when(name.contains(character), mark)
                for mark, character in _PUNCTUATION_MARKS.items()
            ]
        )
    )
    return (
        addresses.withColumn("mark", F.explode(marks))
        .groupBy("st_name", "st_type", "mark")
        .agg(
            F.count("*").alias("addresses"),
            F.min("addr_numbe").alias("min_number"),
            F.max("addr_numbe").alias("max_number"),
        )
    )


def audit_name_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street names with a Mc or Saint prefix, and flag those covered by a name correction rule."""
    name = F.col("st_name")
    prefix = first_matching_label(
        (name.startswith("MC"), "MC"), (name.startswith("ST "), "ST"), otherwise=None
    )
    names = read_table(spark, data_dir, "raw_addresses").select(
        trimmed("st_name").alias("st_name")
    )
    name_counts = (
        names.filter(prefix.isNotNull())
        .groupBy("st_name", prefix.alias("prefix"))
        .agg(F.count("*").alias("addresses"))
    )
    spellings = {
        "cased_name": capitalize_words(name),
        "fixed_name": normalize_street_name(
            name, read_rules(spark, data_dir, "import")
        ),
    }
    return name_counts.withColumns(spellings).withColumn(
        "covered", F.col("cased_name") != F.col("fixed_name")
    )


def audit_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direction and street type codes that have no matching rule and would be dropped from names."""

    def find_unknown_codes(
        table: str, rule_set: str, type_field: str, *direction_fields: str
    ) -> DataFrame:
        rules = read_rules(spark, data_dir, rule_set)
        codes_by_field = {type_field: rules.street_types} | dict.fromkeys(
            direction_fields, rules.directions
        )
        codes = [
            record(
                field=F.lit(field),
                code=F.when(~trimmed(field).isin("", *known_codes), trimmed(field)),
            )
            for field, known_codes in codes_by_field.items()
        ]
        return read_table(spark, data_dir, table).select(
            F.lit(table).alias("source"), "gid", F.inline(F.array(*codes))
        )

    occurrences = find_unknown_codes("raw_addresses", "import", "st_type", "st_dir")
    occurrences = occurrences.union(
        find_unknown_codes("centerlines", "centerline", "featype", "dirpre", "dirsuf")
    ).dropna()
    return occurrences.groupBy("source", "field", "code").agg(
        F.count("*").alias("uses"), F.min("gid").alias("first_gid")
    )


def audit_repeated_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that occur at multiple locations and would be imported as duplicates."""
    addresses = _read_tagged_addresses(
        spark, data_dir, read_rules(spark, data_dir, "import")
    )
    addresses = addresses.dropna(subset=["x", "housenumber", "street"]).fillna(
        {"postcode": ""}
    )
    groups = addresses.groupBy("housenumber", "street", "postcode").agg(
        F.count("*").alias("points"),
        F.count_distinct("x", "y").alias("positions"),
        F.min("gid").alias("first_gid"),
        F.hypot(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("spread_ft"),
    )
    return groups.filter(F.col("positions") > 1)


def audit_streets_without_centerline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find importable addresses whose street does not match any centerline name."""
    rules = read_rules(spark, data_dir, "import")
    addresses = filter_importable_addresses(
        read_table(spark, data_dir, "raw_addresses")
    )
    spellings = _unmatched_spellings(
        addresses, _read_named_centerlines(spark, data_dir, rules), rules
    )
    spellings = with_group_aggregates(
        spellings, ["street"], _STREET_FIELDS, street_addresses=F.sum("addresses")
    )
    address_streets = addresses.select("gid", *_trimmed_street_fields())
    return lookup(address_streets, spellings, _STREET_FIELDS, "inner").select(
        "gid", "street", "street_addresses"
    )


def suggest_street_spellings(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest centerline name, by edit distance, for each street without a matching centerline."""
    rules = read_rules(spark, data_dir, "import")
    centerlines = _read_named_centerlines(spark, data_dir, rules)
    spellings = _unmatched_spellings(
        filter_importable_addresses(read_table(spark, data_dir, "raw_addresses")),
        centerlines,
        rules,
    )
    streets = spellings.groupBy(F.col("street").alias("name")).agg(
        F.sum("addresses").alias("addresses")
    )
    candidates = centerlines.select(compute_once(candidate=F.col("street"))).filter(
        F.col("candidate") != ""
    )
    best_match = F.min(F.struct("edits", "candidate"))
    matches = similar_names(streets, candidates, max_edits).groupBy("name")
    matches = matches.agg(
        F.count("*").alias("candidates"),
        best_match["candidate"].alias("suggestion"),
        best_match["edits"].alias("edits"),
    )
    return (
        streets.join(matches, "name", "left")
        .fillna({"candidates": 0})
        .withColumnRenamed("name", "street")
    )


def audit_nearest_centerline(
    spark: SparkSession, data_dir: str, radius: float = SEARCH_RADIUS_FT
) -> DataFrame:
    """Join each importable address to the nearest named centerline, to detect points on the wrong street."""
    rules = read_rules(spark, data_dir, "import")
    addresses = _read_tagged_addresses(spark, data_dir, rules).filter(
        F.col("x").isNotNull()
    )
    lines = _read_named_centerlines(spark, data_dir, rules).filter(
        trimmed("feanme") != ""
    )
    names = lines.select("line_gid", F.col("street").alias("centerline_name"))
    nearest = lookup(nearest_line(addresses, lines, radius), names, ["line_gid"])
    same_street = F.when(
        F.col("line_gid").isNotNull(),
        F.col("street").eqNullSafe(F.col("centerline_name")),
    )
    return addresses.join(nearest, "gid", "left").select(
        "gid",
        "street",
        F.col("line_gid").alias("centerline_gid"),
        "centerline_name",
        F.col("distance").alias("distance_ft"),
        same_street.alias("same_street"),
    )


def audit_block_numbers(
    spark: SparkSession, data_dir: str, radius: float = SEARCH_RADIUS_FT
) -> DataFrame:
    """Find addresses whose hundred block differs from the block number of the nearest segment of their street."""
    rules = read_rules(spark, data_dir, "import")
    house_number = F.col("addr_numbe")
    block = trimmed("block_num")
    addresses = _read_tagged_addresses(spark, data_dir, rules).filter(house_number > 0)
    lines = _read_named_centerlines(spark, data_dir, rules)
    blocks = lines.select(
        "line_gid",
        F.when(block.rlike(r"\A[0-9]{1,9}\z"), block.cast("long")).alias(
            "block_number"
        ),
    )
    nearest = lookup(
        nearest_line(addresses, lines, radius, on=["street"]), blocks, ["line_gid"]
    )
    mismatches = addresses.join(nearest, "gid").filter(
        house_number - house_number % 100 != F.col("block_number")
    )
    return mismatches.select(
        "gid",
        "street",
        "addr_numbe",
        F.col("line_gid").alias("centerline_gid"),
        "block_number",
    )


_STREET_FIELDS = ["st_dir", "st_name", "st_type"]


def _trimmed_street_fields() -> list[Column]:
    return [trimmed(name).alias(name) for name in _STREET_FIELDS]


def _read_tagged_addresses(
    spark: SparkSession, data_dir: str, rules: TagRules
) -> DataFrame:
    addresses = filter_importable_addresses(
        read_table(spark, data_dir, "raw_addresses")
    )
    return addresses.withColumns(address_parts(rules)).select(
        "*", compute_once(**G.coordinates(F.col("geom")))
    )


def _read_named_centerlines(
    spark: SparkSession, data_dir: str, rules: TagRules
) -> DataFrame:
    lines = read_table(spark, data_dir, "centerlines").withColumnRenamed(
        "gid", "line_gid"
    )
    return lines.withColumn("street", centerline_name(rules))


def _unmatched_spellings(
    addresses: DataFrame, centerlines: DataFrame, rules: TagRules
) -> DataFrame:
    """Return raw streets that match no centerline. Aggregating first translates each once, not once per address."""
    spellings = (
        addresses.groupBy(*_trimmed_street_fields())
        .agg(F.count("*").alias("addresses"))
        .filter(F.col("st_name") != "")
    )
    spellings = spellings.withColumn(
        "street", street_name(*map(F.col, _STREET_FIELDS), rules)
    )
    return spellings.join(
        centerlines.select("street").distinct(), "street", "left_anti"
    )
