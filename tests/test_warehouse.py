import datetime as dt

import pytest

from carelake.plans import warehouse
from carelake.sources import extracts
from tests import oracle


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_control_totals(spark, folder, request, monkeypatch):
    monkeypatch.setattr(oracle, "TABLES", [*oracle.TABLES, "patient_feedback"])
    root = request.getfixturevalue(folder)
    oracle.assert_same(warehouse.run_typed_warehouse_load(spark, root), root, warehouse.TYPED_WAREHOUSE_LOAD_SQL)


def test_csv_and_parquet_load_the_same_rows(spark, odd, tmp_path):
    for table in extracts.SCHEMAS:
        rows = extracts.read_extract(spark, odd, table)
        target = f"{tmp_path}/{table}" + ("" if table == "billing" else ".csv")
        rows.select([rows[c].cast("string") for c in rows.columns]).repartition(3).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                         ignoreTrailingWhiteSpace=False).csv(target)
    for table in extracts.SCHEMAS:
        csv, parquet = (extracts.load_extract(spark, root, table) for root in (str(tmp_path), odd))
        assert csv.schema.simpleString() == parquet.schema.simpleString()
        assert parquet.exceptAll(csv).count() == csv.exceptAll(parquet).count() == 0, table


def test_unreadable_values_and_absent_columns(spark, tmp_path):
    (tmp_path / "billing.csv").write_text('invoice_id,billing_date,gross_amount,payment_status,surplus\nI1,2024-12-01,12.345,"Pend""ing",x\n'
                                          "I2,2024-13-01,much,,x\nI2,2024-13-01,much,,x\nI3,2024-1-5,7,Paid,x\n")
    rows = {r.invoice_id: r for r in extracts.load_extract(spark, str(tmp_path), "billing").collect()}
    assert len(rows) == 3 and "surplus" not in rows["I1"]
    assert (rows["I1"].billing_date, str(rows["I1"].gross_amount), rows["I1"].payment_status) == (dt.date(2024, 12, 1), "12.35", 'Pend"ing')
    assert rows["I2"].billing_date is rows["I2"].gross_amount is rows["I2"].payment_status is rows["I3"].billing_date is None
    assert all((r.quantity, r.insurance_paid, r.bad_debt_flag, r.due_date) == (1, 0, False, None) for r in rows.values())
    with pytest.raises(FileNotFoundError):
        extracts.read_extract(spark, str(tmp_path), "patients")


def test_batches_of_parquet_may_gain_columns(spark, tmp_path):
    spark.createDataFrame([("B1", 5)], "bed_id string, room_number int").write.parquet(f"{tmp_path}/bed_utilization/one.parquet")
    spark.createDataFrame([("B2", True)], "bed_id string, is_isolation_room boolean").write.parquet(f"{tmp_path}/bed_utilization/two.parquet")
    rows = extracts.read_extract(spark, f"{tmp_path}/bed_utilization", "one")
    assert extracts.typed(rows, "bed_id string, room_number string, ward string", {"ward": "ICU"}).first()[1:] == ("5", "ICU")
