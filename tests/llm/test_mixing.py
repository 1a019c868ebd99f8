import math
from collections import Counter
from itertools import accumulate, count

import pytest

from tests.llm.corpus import make_documents_df, collect_sorted_rows, with_extra_columns
from touchline.frames.columns import create_local_df
from touchline.frames.sampling import uniform
from touchline.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    poisson_resample,
    compute_source_sizes,
)


def poisson_quantile(mean, probability):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_copy_counts_match_poisson_inverse_cdf_at_any_rate(spark):
    rates = {"rare": 0.05, "even": 1.0, None: 3.5, "heavy": 900.0}
    sources = ["heavy"] * 4 + ["rare", "even", None, "unlisted"] * 100
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"text {doc_id}", "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    resampled_df = poisson_resample(
        docs_df,
        create_local_df(spark, list(rates.items()), "source string, rate double"),
        seed=5,
    )
    uniform_draws_df = docs_df.filter("source IS DISTINCT FROM 'unlisted'").select(
        "doc_id", "source", uniform(5, "doc_id", "text")
    )
    expected = [
        (doc_id, copy_no + 1)
        for doc_id, source, uniform_draw in uniform_draws_df.collect()
        for copy_no in range(poisson_quantile(rates[source], uniform_draw))
    ]
    assert collect_sorted_rows(resampled_df, "doc_id", "copy_no") == sorted(
        expected, key=repr
    )


def test_mix_respects_source_weights_and_shuffles_deterministically(spark):
    rows = [
        (n, "x" * 9, "en", "big") if n % 10 else (n, "x" * 29, "en", "small")
        for n in range(20_000)
    ]
    docs_df = make_documents_df(spark, rows)
    mixed_rows = mix_sources(
        docs_df, {"big": 1, "small": 3, "absent": 5}, epochs=2
    ).collect()
    sizes = Counter()
    for row in mixed_rows:
        sizes[row.source] += row.n_chars + 1
    assert sizes == pytest.approx({"big": 120_000, "small": 360_000}, rel=0.04)
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    assert sum(row.source == "big" for row in mixed_rows[:2000]) == pytest.approx(
        1000, abs=100
    )
    assert (
        mix_sources(docs_df.repartition(3), {"big": 1, "small": 3}, epochs=2).collect()
        == mixed_rows
    )


def test_temperature_flattens_source_distribution(spark):
    sizes_df = compute_source_sizes(
        make_documents_df(
            spark, [(1, "x" * 899, "en", "big"), (2, "x" * 99, "en", "small")]
        )
    )
    assert dict(compute_sampling_rates(sizes_df).collect()) == pytest.approx(
        {"big": 750 / 900, "small": 250 / 100}
    )
    assert dict(
        compute_sampling_rates(sizes_df, temperature=1).collect()
    ) == pytest.approx({"big": 1, "small": 1})
    with pytest.raises(ValueError):
        compute_sampling_rates(sizes_df, {"big": -1})


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, "", "en", None),
        (None, "a", "en", None),
        (3, "x" * 500_000, "en", None),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows + rows[:1]),
        "position",
        "rate",
        "_law",
        "_copies",
        "ticket",
        "count",
    )
    mixed_df = mix_sources(docs_df, epochs=20)
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert (
        mixed_df.columns == [*docs_df.columns, "copy_no"]
        and set(copy_counts) == {1, 2, 3, None}
        and copy_counts[1] % 2 == 0
    )
    assert (
        mix_sources(docs_df.limit(0)).count() == mix_sources(docs_df, {}).count() == 0
    )
