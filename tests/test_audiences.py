"""Test distinct counts in the audience cube when IDs span many dimension combinations."""

from itertools import product

from songwire.plans.reports.audiences import audience_breakdown
from songwire.statements import load_statement
from tests.building import add_rows
from tests.comparing import assert_matches_sql
from tests.worked_examples import landed


def test_counts_each_id_once_per_subtotal(spark, tmp_path, either_size):
    values = [None, "", "a", "A"]
    combinations = [
        dict(zip(("language", "device", "type"), dims))
        for dims in product(values, repeat=3)
    ]
    # Synthetic data: post and user IDs overlap, and one user has hundreds of devices.
    rows = [
        *(landed(n % 7, n % 5, **dims) for n, dims in enumerate(combinations)),
        *(
            landed(f"{n}-{suffix}", None, **dims)
            for n, dims in enumerate(combinations)
            for suffix in "ab"
        ),
        *(landed(n, "busy", device=f"App {n}") for n in range(500)),
        *(
            landed("", user, language=language)
            for user in ("", "x")
            for language in ("de", None)
        ),
        landed(None, "without a post", language="unused"),
    ]
    for _ in range(2):
        add_rows(tmp_path, "landed_posts", rows)
    result = audience_breakdown(spark, str(tmp_path))
    assert_matches_sql(result, load_statement("audience_breakdown"), tmp_path)
