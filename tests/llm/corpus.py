"""Helpers for generating synthetic test texts and documents."""

import random

from touchline.frames.columns import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion".split(),
    "de": "en er ch sch ei ung keit ber ü ä ß pf tz".split(),
    "es": "ción os as ñ ue ll rr ado mente í ó ez ja".split(),
}


def words(num_words, seed, language="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed, language="en"):
    return " ".join(words(num_words, seed, language))


def replace_random_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from texts (ids start at 0) or ``(doc_id, text[, lang[, source]])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in tuples
    ]
    return create_local_df(spark, records, DOCUMENT_SCHEMA)


def with_extra_columns(df, *names):
    """Add dummy string columns with the given names, plus one whose name requires quoting."""
    return df.selectExpr("*", *[f"'clutter' AS `{name}`" for name in (*names, "a.b")])


def collect_sorted_rows(df, *columns):
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
