"""Small synthetic corpora for the tests."""

import random

from hypothesis import HealthCheck, settings, strategies
from pyspark.sql import functions as F

from tests.support.frames import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Été ÉTÉ été ſ İ K \N{GAME DIE} 漢字",
    "no\N{NO-BREAK SPACE}break\x85and\x1fcontrols\x00inside",
    "line\r\nline\r\nline\n\nline\nline",
    "x" * 70_000,
    "again and " * 30_000,
]

# The operators' temporary and output column names, plus one name that needs quoting.
COLLIDING_COLUMNS = [
    *(
        "id",
        "version",
        "component",
        "key",
        "place",
        "range",
        "group",
        "site",
        "row",
        "a.b `c`",
    ),
    *(
        "_fields",
        "_FIELDS_",
        "_findings",
        "_latest",
        "_kept",
        "_draw",
        "_place",
        "_range",
    ),
    *(
        "_tokens",
        "_best",
        "_salt",
        "_right_0",
        "kept",
        "N_Words",
        "n_tokens",
        "size",
        "slot",
    ),
    *("spans", "verdict", "host", "bucket", "log_weight", "n_rows", "n_groups"),
]

fast_settings = settings(
    max_examples=300, deadline=None, database=None, suppress_health_check=HealthCheck
)


def text_lists_strategy(*pieces, max_pieces=40):
    """Generate lists of nullable texts from a small set of pieces, so repeats are common."""
    text_strategy = strategies.lists(
        strategies.sampled_from(pieces), max_size=max_pieces
    ).map("".join)
    return strategies.lists(strategies.none() | text_strategy, max_size=6)


def prose(seed, n_words):
    """Generate random words. Texts with different seeds rarely share a word sequence."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouéü"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark, texts):
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark, rows):
    return create_df(spark, "doc_id bigint, text string", rows)


def edge_case_rows():
    """Return rows for the edge-case texts, plus duplicate rows, duplicate IDs and null IDs."""
    duplicate_id_rows = [(50, prose(1, 30))] * 2 + [
        (51, prose(2, 30)),
        (51, prose(3, 30)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, prose(4, 30)),
        (None, None),
        (-(2**63), "least"),
    ]


def with_colliding_columns(df):
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})
