"""How work on large tables is shared out: common values are dealt to several tasks, and no text is
read twice. The rows are made up here."""

from __future__ import annotations

from lakehold.operators.transactions import CSV_COLUMNS
from lakehold.plans.incremental import landing_load_preview
from lakehold.sources.files import CSV_WRITE_OPTIONS


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_preview_reads_each_total_once(spark, tmp_path, capsys):
    line = ("1", "t1", "2024-01-01 10:00:00", "i", "thing", "2", "1.5", "France")
    spark.createDataFrame([line, line], CSV_COLUMNS).coalesce(1).write.options(**CSV_WRITE_OPTIONS, header=True).csv(str(tmp_path / "in"))
    preview = landing_load_preview(spark, str(tmp_path / "in"))
    assert [(r.rows, r.new_rows, r.new_transactions, r.new_value, r.skipped_value) for r in preview.collect()] == [(2, 2, 1, 6.0, None)]
    aggregates = [x for x in _plan(preview, capsys).splitlines() if "Aggregate" in x]
    assert aggregates and not any("CostPerItem" in x for x in aggregates)
