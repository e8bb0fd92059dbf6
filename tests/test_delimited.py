"""CSV tables: split files, quoted line breaks, streams.  The records are made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskroll.plans import history
from riskroll.sources import delimited
from riskroll.sources.tables import read_table, stream_table
from riskroll.streaming.installments import installment_behaviour_stream

ODD = ["plain", 'two\nlines', 'a ""quoted"" word', "\n\nthree\n", "comma, inside", "", "é\r\nwindows", 'ends with ""', "x" * 300]


@pytest.fixture()
def small_splits(spark):
    """Cuts every file into pieces of one kilobyte."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "1000")
    yield
    for n, value in zip(names, before):
        spark.conf.set(n, value)


def write(folder, name, texts, line_end="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(f"id,text,note{line_end}" + "".join(f'{k},"{t}",{k % 7}{line_end}' for k, t in enumerate(texts)))
    return path


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_read_by_several_tasks(spark, scratch_dir, small_splits, line_end):
    texts = [ODD[k % len(ODD)] for k in range(900)]
    path = write(scratch_dir, "t.csv", texts, line_end)
    assert spark.read.text(path).rdd.getNumPartitions() > 10
    found = delimited.read_records(spark, path)
    rows = sorted((int(r.id), r.text or "", r.note) for r in found.collect())
    assert rows == [(k, t.replace('""', '"'), str(k % 7)) for k, t in enumerate(texts)]


def test_several_files_keep_their_own_borders(spark, scratch_dir, small_splits):
    folder = os.path.join(scratch_dir, "t.csv")
    os.mkdir(folder)
    for k in range(3):
        write(folder, f"part-{k}.csv", ["a\nb"] * (50 + k))
    found = delimited.read_records(spark, folder)
    assert found.groupBy("text").count().collect() == [("a\nb", 153)]


def test_files_without_line_breaks_in_values_use_the_plain_reader(spark, scratch_dir, small_splits):
    found = delimited.read_records(spark, write(scratch_dir, "t.csv", ["one", "two ""words"""] * 300))
    assert found.rdd.getNumPartitions() > 5 and found.count() == 600


@pytest.mark.parametrize("as_folder", [True, False])
def test_streams_read_csv_tables(spark, sf0001, scratch_dir, as_folder):
    for name in ("application_train", "installments_payments"):
        table, path = read_table(spark, sf0001, name), os.path.join(scratch_dir, f"{name}.csv")
        if as_folder:
            table.repartition(3).write.options(header=True, escape='"').csv(path)
        else:
            table.toPandas().to_csv(path, index=False)
    assert stream_table(spark, scratch_dir, "installments_payments").isStreaming
    rounded = lambda df: {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}
    streamed = installment_behaviour_stream(spark, scratch_dir, os.path.join(scratch_dir, "work"))
    assert rounded(streamed) == rounded(history.installment_behaviour(spark, sf0001))
    assert streamed.filter(F.col("ratio_payment_short").isNotNull()).count() > 0
