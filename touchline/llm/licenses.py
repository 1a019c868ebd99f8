"""Detect the licence of each file in a directory tree using only built-in DataFrame functions.

Complete licence files and headers, at any position in a text, are compared with full licence texts and standard
headers by cosine similarity of sparse TF-IDF vectors over unigrams and bigrams. Short notices are compared with
licence names and single sentences. A file without a recognized notice inherits from the licence file of its nearest
ancestor directory. Texts are read once, only legal passages are shuffled, and these are deduplicated before scoring.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    from_json,
    inline,
    length,
    lit,
    log,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    sqrt,
    struct,
    to_json,
)

from touchline.frames.checkpoints import stored
from touchline.frames.hot_groups import repartition_if_small
from touchline.frames.joins import union_all
from touchline.functions.text import sql_string
from touchline.llm.array_sql import let
from touchline.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES
from touchline.llm.license_wordings import FULL_TEXT_TEMPLATES
from touchline.llm.tables import broadcast_if_small

# Reported for a licence file that matches no template.
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?$"

# A short notice may be line-wrapped, so try windows of this many lines or sentences starting at each keyword.
_PASSAGE_LINES = (1, 2, 4)

# Passage scopes, from narrowest to widest. A match in a wider scope takes precedence over any in a narrower one.
_WINDOW, _BLOCK, _FILE = range(3)

# Consecutive line comments, a block comment or a docstring. Possessive quantifiers avoid stack overflow on long input.
_COMMENT_PATTERN = (
    r"(?ms)(?:^[ \t]*+(?:#|//|--|;|%|!|\.\\\"|dnl\b|@?rem\b)[^\n]*+\n?)++"
    r"|/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|(\"{3}|'{3}).*?(?:\1|\z)"
)
_PARAGRAPH_BREAK_PATTERN = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"

# Conditions and disclaimers may not contain a licence keyword, but still belong to the adjacent notice.
_LEGAL_KEYWORDS = ("copyright", "warrant", "liab", "distribut")


def _contains_any_sql(text: str, keywords: Sequence[str]) -> str:
    return " OR ".join(
        f"contains({text}, {sql_string(keyword)})" for keyword in keywords
    )


def _windows(keywords: Sequence[str]) -> str:
    windows = ", ".join(
        f"array_join(slice(lines, place + 1, {count}), ' ')" for count in _PASSAGE_LINES
    )
    per_line = f"transform(lines, (line, place) -> IF({_contains_any_sql('line', keywords)}, array({windows}), array()))"
    return let(f"flatten({per_line})", lines=r"split(lowered, r'(\n|(?<=[.!?]) )\s*')")


def _candidate_blocks_sql(keywords: Sequence[str]) -> str:
    """Build SQL that extracts the blocks containing a keyword.

    A block is a comment, a run of consecutive legal paragraphs, or the span from the first legal paragraph to the last.
    """
    runs = r"split(array_join(zip_with(paragraphs, legal, (part, kept) -> IF(kept, part, '')), '\n'), '\n\n+')"
    span = r"array_join(slice(paragraphs, opening, greatest(closing - opening + 1, 0)), '\n')"
    paragraph_blocks = let(
        rf"transform(array_append({runs}, {span}), block -> btrim(block, '\n'))",
        paragraphs=f"split(lowered, {sql_string(_PARAGRAPH_BREAK_PATTERN)})",
        legal=f"transform(paragraphs, paragraph -> {_contains_any_sql('paragraph', (*keywords, *_LEGAL_KEYWORDS))})",
        opening="greatest(int(array_position(legal, true)), 1)",
        closing="size(legal) + 1 - int(array_position(reverse(legal), true))",
    )
    comments = f"regexp_extract_all(lowered, {sql_string(_COMMENT_PATTERN)}, 0)"
    return f"filter(concat({comments}, {paragraph_blocks}), block -> {_contains_any_sql('block', keywords)})"


def _candidate_passages_sql(keywords: Sequence[str]) -> str:
    by_scope = {
        _WINDOW: _windows(keywords),
        _BLOCK: _candidate_blocks_sql(keywords),
        _FILE: "IF(is_license_file, array(lowered), array())",
    }
    scoped_passages = ", ".join(
        f"transform(array_distinct({passages}), passage -> named_struct('scope', {scope}, 'passage', passage))"
        for scope, passages in by_scope.items()
    )
    has_license_text = f"(is_license_file AND lowered != '') OR {_contains_any_sql('lowered', keywords)}"
    return let(
        f"IF({has_license_text}, concat({scoped_passages}), NULL)",
        lowered="lower(text)",
    )


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    terms = let(
        "concat(words, array_compact(transform(words, (word, place) -> concat(word, ' ', get(words, place + 1)))))",
        words=r"regexp_extract_all(lower(passage), r'[\p{L}\p{N}]+', 0)",
    )
    exploded = passages.select(*keys, explode_outer(expr(terms)).alias("term"))
    return exploded.groupBy(*keys, "term").agg(
        (1 + log(F.count("*"))).alias("frequency")
    )


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, int, str]]
) -> DataFrame:
    """Return one row per template and term, with its IDF (``rarity``) and L2-normalized TF-IDF ``weight``."""
    templates_json = json.dumps(
        [
            dict(zip(("license", "precedence", "passage"), template))
            for template in templates
        ]
    )
    parsed = from_json(
        lit(templates_json),
        "array<struct<license: string, precedence: int, passage: string>>",
    )
    rows = (
        spark.range(1, numPartitions=1)
        .select(posexplode(parsed))
        .selectExpr("pos AS template", "col.*")
    )
    idf = 1 + log(
        (len(templates) + 1) / (F.count("*").over(Window.partitionBy("term")) + 1)
    )
    terms = _term_frequencies(rows, "template", "license", "precedence").withColumn(
        "rarity", idf
    )
    weight = col("frequency") * col("rarity")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return stored(
        terms.withColumn("weight", weight / norm).drop("frequency"), "templates"
    )


def _match_templates(
    passages: DataFrame,
    templates: Sequence[tuple[str, int, str]],
    min_similarity: float,
) -> DataFrame:
    """Return the best template match (``verdict``) for each ``passage_id`` that reaches ``min_similarity``."""
    vectors = _template_vectors(passages.sparkSession, templates)
    idfs = broadcast_if_small(vectors.select("term", "rarity").distinct())
    tf_idf = col("frequency") * coalesce("rarity", 1 + log(lit(len(templates) + 1)))
    terms = _term_frequencies(passages, "passage_id").join(idfs, "term", "left")
    terms = terms.select("passage_id", "term", tf_idf.alias("strength"))

    norms = terms.groupBy("passage_id").agg(
        expr("sqrt(sum(strength * strength)) AS length")
    )
    shared_terms = terms.join(broadcast_if_small(vectors), "term").groupBy(
        "passage_id", "template", "license", "precedence"
    )
    dot_products = shared_terms.agg(expr("sum(strength * weight) AS product")).join(
        norms, "passage_id"
    )
    similarities = dot_products.withColumn(
        "similarity", expr("round(product / length, 9)")
    )
    matches = similarities.filter(col("similarity") >= min_similarity)
    best_match = "max_by(struct(precedence, similarity, license), struct(similarity, license)) AS verdict"
    return stored(matches.groupBy("passage_id").agg(expr(best_match)), "verdicts")


def _with_direct_matches(
    files: DataFrame,
    templates: Sequence[tuple[str, int, str]],
    full_text_templates: Sequence[tuple[str, int, str]],
    min_similarity: float,
) -> DataFrame:
    """Add the best match among each file's passages as ``own``. Files without passages skip the join."""
    with_passages = files.filter("passages IS NOT NULL").withColumn(
        "notice_id", md5(to_json("passages"))
    )
    passages = with_passages.select("notice_id", inline("passages")).withColumn(
        "passage_id", md5("passage")
    )

    def match_passages(
        candidates: DataFrame, scope_templates: Sequence[tuple[str, int, str]]
    ) -> DataFrame:
        distinct_passages = candidates.select("passage_id", "passage").dropDuplicates(
            ["passage_id"]
        )
        passage_matches = _match_templates(
            distinct_passages, scope_templates, min_similarity
        )
        return (
            candidates.select("notice_id", "scope", "passage_id")
            .distinct()
            .join(passage_matches, "passage_id")
        )

    is_short = col("scope") == _WINDOW
    matches = [
        match_passages(passages.filter(is_short), templates),
        match_passages(passages.filter(~is_short), full_text_templates),
    ]
    widest_match = F.max(struct("scope", "verdict.*")).alias("own")
    best_matches = stored(
        union_all(matches).groupBy("notice_id").agg(widest_match), "notices"
    )
    with_matches = with_passages.join(best_matches, "notice_id", "left").drop(
        "notice_id"
    )
    return union_all([with_matches, files.filter("passages IS NULL")]).drop("passages")


def _resolve_directory_licenses(files: DataFrame) -> DataFrame:
    """For each ``directory`` with licence files in or above it, return the best match of the nearest as ``inherited``."""
    license_files = files.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    licensed_dirs = license_files.agg(
        F.max(struct(col("own").alias("verdict"), "path")).alias("inherited")
    )
    # The root is an ancestor of every directory. Materializing lets the join split such a skewed key.
    licensed_dirs = stored(licensed_dirs, "licensed-directories")
    ancestors = let(
        "transform(sequence(0, size(parts)), depth -> array_join(slice(parts, 1, depth), '/'))",
        parts="split(directory, '/')",
    )
    dir_ancestors = (
        files.select("directory")
        .distinct()
        .withColumn("ancestor", explode_outer(expr(ancestors)))
    )
    nearest = max_by("inherited", length("ancestor")).alias("inherited")
    return stored(
        dir_ancestors.join(licensed_dirs, "ancestor").groupBy("directory").agg(nearest),
        "directories",
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, int, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = 0.6,
    full_text_templates: Sequence[tuple[str, int, str]] = FULL_TEXT_TEMPLATES,
) -> DataFrame:
    """Detect each file's ``license`` from its ``path`` and ``text``, and return it with ``doc_id`` and ``path``.

    ``found_in`` is ``notice``, ``license_file`` or ``ancestor``; ``license_path`` is the file the licence came from
    and ``similarity`` is its cosine similarity. These and ``license`` are null if no licence applies. An unrecognized
    licence file gives ``NOASSERTION`` and still overrides those in ancestor directories. A file with null or empty
    text can only inherit a licence, and one with a null path cannot inherit. Ties go to the licence, then the path,
    that sorts last. Other columns are ignored.

    A licence file whose full text matches one of the ``full_text_templates`` uses that match. Otherwise, as in any
    file, the best-matching comment or run of legal paragraphs is used, falling back to short notices and ``templates``.
    """
    scanned = repartition_if_small(files).select(
        "doc_id",
        "path",
        regexp_extract("path", r"(?s)^(.*)/", 1).alias("directory"),
        coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)).alias(
            "is_license_file"
        ),
        "text",
    )
    scanned = scanned.withColumn(
        "passages", expr(_candidate_passages_sql(keywords))
    ).drop("text")
    with_matches = _with_direct_matches(
        stored(scanned, "files"), templates, full_text_templates, min_similarity
    )
    resolved = with_matches.join(
        _resolve_directory_licenses(with_matches), "directory", "left"
    ).selectExpr(
        "doc_id",
        "path",
        """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'notice'
            WHEN inherited IS NOT NULL THEN 'ancestor' END AS found_in""",
        "IF(is_license_file OR own IS NOT NULL, struct(own AS verdict, path), inherited) AS deciding",
    )
    return resolved.selectExpr(
        "doc_id",
        "path",
        f"nvl2(found_in, coalesce(deciding.verdict.license, '{UNRECOGNIZED}'), NULL) AS license",
        "found_in",
        "deciding.path AS license_path",
        "deciding.verdict.similarity",
    )
