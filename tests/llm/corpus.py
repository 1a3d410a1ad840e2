"""Synthetic documents for the corpus operator tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.shapes import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for each synthetic language. Two of the languages share the Latin script.
SYLLABLES = {
    "aa": "ta ke ri mo su na hi lo pe ku ya wa".split(),
    "bb": "schö ber ung zwi dorf ach pfl ück eit ver gra ßen".split(),
    "cc": "да ну ло ве ри ско жи ть пра во зна ет".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key size copies copy kept verdict shard slot bucket order range text_hash digest words lines point"
    " own group count key value fingerprint payload n_turns weight _hash _other_source"
    " vector cluster distance score rank is_anchor probe_id fold cell total predicted"
).split()


def generate_text(seed, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic text from synthetic words, with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + sep
        for sep in separators
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from rows of ID and text, with optional language and source."""
    return make_df(
        spark, DOCUMENT_SCHEMA, [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    )


def with_clashing_columns(table: DataFrame) -> DataFrame:
    return table.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def runs_python(table: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", table._jdf.queryExecution().executedPlan().toString()
        )
    )
