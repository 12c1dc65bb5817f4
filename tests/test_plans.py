"""Physical-plan checks: the shapes that keep the jobs scalable."""

from ledgerflow.jobs import landing_jobs as LJ
from ledgerflow.operators import dedup, typing
from ledgerflow.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_survivor_limit_runs_before_the_shuffle(spark, sf0001):
    plan = _plan(dedup.dedup_transactions(typing.typed_rows(tables.landed(spark, sf0001), None)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_anti_join_is_a_real_anti_join(spark, sf0001):
    plan = _plan(LJ.new_rows_anti_join(spark, sf0001))
    assert "LeftAnti" in plan
    assert "FullOuter" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_typing_reads_only_needed_columns(spark, sf0001):
    plan = _plan(typing.typed_rows(tables.landed(spark, sf0001), None))
    assert "accountnumber" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_rank_expansion_in_chunks_matches_plain_numbering(spark, odd):
    typed = typing.typed_rows(tables.landed(spark, odd), None)
    plain = sorted(tuple(str(x) for x in r) for r in dedup.rank_duplicates(typed).collect())
    chunked = sorted(tuple(str(x) for x in r) for r in dedup.rank_duplicates(typed, chunk=2).collect())
    assert plain == chunked
