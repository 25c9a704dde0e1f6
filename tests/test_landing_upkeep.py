"""Repairs, column profiles and pseudonymised exports of landing records."""

import math
from collections import Counter

from pyspark.sql import functions as F

from ledgerline import reports
from ledgerline.operators import profile
from ledgerline.operators.profile import monthly_column_profile
from ledgerline.operators.validate import valid_transactions
from ledgerline.plans import exports
from ledgerline.schema import CORRUPT_COLUMN, CSV_HEADER, RECORD_COLUMNS, RECORD_TYPES
from ledgerline.sources.landing import landing_records


def _record(i, time="2026-05-01T10:00:00", q="1", price="10.00", discount="0.10", end=""):
    return f"t{i},c1,{time},NA,US,p1,x,{q},{price},{discount},card,completed{end}"


# Made-up records, and what the repaired fields are; None: not to be repaired.
CASES = [
    (_record(1), None),
    (_record(2, end=","), ("2026-05-01T10:00:00", 10.0, 0.1)),
    (_record(3, end=",x"), None),
    (_record(4, time=" 2026-5-1 10:00:00.123Z "), ("2026-05-01T10:00:00", 10.0, 0.1)),
    (_record(5, time="2026-02-30T10:00:00Z"), None),
    (_record(6, price='"1,299.00"'), ("2026-05-01T10:00:00", 1299.0, 0.1)),
    (_record(7, price='"12,50"'), None),
    (_record(8, discount="10%"), ("2026-05-01T10:00:00", 10.0, 0.1)),
    (_record(9, discount="20.00"), ("2026-05-01T10:00:00", 10.0, 0.2)),
    (_record(10, discount="1.5"), None),
    (_record(11, discount="150%"), None),
    (_record(12, q="two", discount="15"), None),
    (_record(13, time="2026-05-01 10:00:00", price='"2,000,000"', discount="5", end=","), ("2026-05-01T10:00:00", 2e6, 0.05)),
    (_record(14, q=" 1"), None),
    (_record(14, time="2026-05-01T10:00:00Z"), ("2026-05-01T10:00:00", 10.0, 0.1)),
    (_record(14, time="2026-05-01T10:00:00Z"), ("2026-05-01T10:00:00", 10.0, 0.1)),
]


def _lines(spark, records):
    rows = [("f1", n + 1, line) for n, line in enumerate([CSV_HEADER, *records])]
    frame = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return frame.selectExpr("*", "timestamp '2026-05-02 00:00:00' AS landed_at")


def test_profile_against_plain_counts(spark, data_dir):
    lines = reports.landing_lines(spark, f"{data_dir}/odd")
    records = landing_records(lines, keep=["landed_at"]).where(f"{CORRUPT_COLUMN} is null").collect()
    months = {}
    for record in records:
        months.setdefault(record.landed_at.date().replace(day=1), []).append(record)

    def order(value):
        return (isinstance(value, float) and math.isnan(value), value)

    found = {(row.landing_month, row.column_name): row for row in monthly_column_profile(lines).collect()}
    assert len(found) == len(months) * len(RECORD_COLUMNS)
    for (month, column), row in found.items():
        values = [record[column] for record in months[month]]
        known = [math.nan if value != value else value for value in values if value is not None]
        counts = Counter("NaN" if value != value else value for value in known)
        numbers = [value for value in known if column in RECORD_TYPES and value == value]
        blanks = sum(isinstance(value, str) and value != "" and not value.strip(" ") for value in known)
        assert (row.records, row.nulls, row.blanks) == (len(values), len(values) - len(known), blanks)
        assert row.distinct_values == len(counts)
        assert (row.min_number, row.max_number) == (min(numbers, default=None), max(numbers, default=None))
        best = max(counts.values(), default=0)
        assert row.top_count == best
        if best:
            top = min((v for v, n in counts.items() if n == best), key=lambda v: (v == "NaN" and column in RECORD_TYPES, v if v != "NaN" or column not in RECORD_TYPES else 0))
            assert row.top_value == top if column not in RECORD_TYPES else order(float(row.top_value)) == order(float(top)) or top == "NaN"


def test_pseudonyms(spark, tmp_path):
    records = [_record(1), _record(1), _record(2).replace("c1", "t1"), _record(3).replace("c1", "C1")]
    rows = valid_transactions(landing_records(_lines(spark, records), keep=[]))
    exported = []
    for key in (b"made-up key", b"made-up key", b"another"):
        exports.write_pseudonymised(rows, key, str(tmp_path / "out"))
        exported.append(exports.read_pseudonymised(spark, str(tmp_path / "out")).collect())
    references = [{tuple(row[:2]) for row in run} for run in exported]
    assert references[0] == references[1] and not references[0] & references[2]
    assert len(exported[0]) == 4 and len(references[0]) == 3
    assert len({row.customer_ref for row in exported[0]}) == 3
    assert not {x for pair in references[0] for x in pair} & {"t1", "t2", "t3", "c1", "C1"}
    assert "made-up key" not in rows.select(exports.pseudonym(rows["customer_id"], "c", b"made-up key"))._jdf.queryExecution().toString()


def test_profile_has_tasks_by_the_size_of_its_input(spark, monkeypatch):
    # made-up records, whose ids all differ
    line = F.concat(F.lit("t"), "id", F.lit(",c1,2026-01-01T10:00:00,NA,US,p,x,1,2.50,0.10,card,completed"))
    landed = F.lit("2026-01-02").cast("timestamp")
    lines = spark.range(2, 5000).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"), line.alias("line"), landed.alias("landed_at"))
    adaptive = "spark.sql.adaptive"
    monkeypatch.setitem(profile.SMALL_TASKS, f"{adaptive}.advisoryPartitionSizeInBytes", "1k")
    monkeypatch.setitem(profile.SMALL_TASKS, f"{adaptive}.coalescePartitions.minPartitionSize", "1k")
    context = spark.sparkContext
    context.setJobGroup("profile", "column profile")
    monthly_column_profile(lines).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(context.statusTracker().getJobInfo, context.statusTracker().getJobIdsForGroup("profile"))
    stages = [context.statusTracker().getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert max(stage.numTasks for stage in stages if stage) > int(spark.conf.get("spark.sql.shuffle.partitions"))
