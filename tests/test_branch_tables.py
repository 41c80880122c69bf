"""Writing to branch tables: audit columns, and emptying one branch."""

import datetime as dt
import re

from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.plans import checks, ingest
from shopvault.sources.extracts import read_extracts
from shopvault.sources.store import TableStore


def test_stamped_rows_get_lasting_random_ids(spark, data_dir):
    folder = f"{data_dir}/odd"
    source = read_extracts(spark, folder)["category"]
    stamped = ingest.audit_column_stamp(spark, folder)
    first, second = ({tuple(r) for r in stamped.select("branch_code", "category_id", "category_name", "rowguid").collect()} for _ in range(2))
    assert first == second and len(first) == source.count()
    values = ["branch_code", "category_id", "category_name"]
    assert sorted(map(repr, stamped.select(*values).collect())) == sorted(map(repr, source.select(*values).collect()))
    ids = {r[3] for r in first}
    assert len(ids) == len(first) and not ids & {r[0] for r in source.select("rowguid").collect()}
    assert all(re.fullmatch("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)
    moment = stamped.select(F.unix_timestamp("modifieddate").alias("t")).distinct().collect()
    assert [r.t for r in moment] == [dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc).timestamp()]


def test_resetting_a_branch_keeps_the_rows_of_others(spark, data_dir, workdir):
    db = TableStore(spark, f"{workdir}/db", new=True)
    extracts = read_extracts(spark, f"{data_dir}/odd")
    with db.transaction():
        for table, rows in extracts.items():
            db.create(schemas.EXTRACT_NAMES[table], rows)
    report = checks.reset_branch(db, "west")
    for table, rows in extracts.items():
        name = schemas.EXTRACT_NAMES[table]
        others = rows.where(~F.col("branch_code").eqNullSafe("west"))
        left = db.read(name)
        assert report[name] == (rows.count(), others.count()) and report[name][0] > report[name][1]
        assert left.exceptAll(others).isEmpty() and others.exceptAll(left).isEmpty()
