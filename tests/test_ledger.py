"""The expense ledger over small, made-up monthly files with deliberately bad rows."""

import datetime as dt
from decimal import Decimal

from quarry.plans.ledger import load_ledger, read_expense_files

HEADER = "trip_id;parent_agency;requesting_agency;traveler_name;job_title;destinations;start_date;end_date;fare_text;per_diem_text"
JANUARY = [
    "1;Saúde;A;Ana;;Rio/RJ;31/01/2025;02/02/2025;10,50; ",
    "2;Saúde;A;Bia;X;\"São; Paulo\";01/01/2025;01/01/2025;;n/d",
    "3;Saúde;A;Caio;X;Rio/RJ;30/02/2025;01/03/2025;1,00;1,00",
    "4;Saúde;A;Davi;X;Rio/RJ;01/01/2025;2025-01-02;1,00;1,00",
    "5;Saúde;A;Eva;X;Rio/RJ;01/01/2025;02/01/2025;12345678901234567890;1,00",
    "6;Saúde;A;\"Said \"\"no\"\"\";X;Rio/RJ;29/02/2024;01/03/2024;-3;7",
]
#: The same columns in another order: a correction of trip 1, and trip 6 once more with a bad amount.
FEBRUARY = [
    ";".join(reversed(line.split(";")))
    for line in ["1;Saúde;B;Ana;;Rio/RJ;31/01/2025;03/02/2025;11;2,5", "6;Saúde;A;Said;X;Rio/RJ;29/02/2024;01/03/2024;1.234,56;7"]
]


def write(scratch, name, header, lines):
    path = f"{scratch}/{name}"
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([header, *lines]) + "\n")
    return path


def test_each_trip_once_and_bad_rows_set_aside(spark, scratch):
    backwards = ";".join(reversed(HEADER.split(";")))
    paths = [write(scratch, "month_02.csv", backwards, FEBRUARY), write(scratch, "month 01+.csv", HEADER, JANUARY),
             write(scratch, "notes.txt", HEADER, JANUARY)]
    ledger_path, quarantine = f"{scratch}/ledger", f"{scratch}/bad"
    for order in (paths, paths[::-1], [*paths, paths[0]]):  # neither order nor repetition matters
        ledger = {row.trip_id: row for row in load_ledger(spark, order, ledger_path, quarantine).collect()}
        assert set(ledger) == {"1", "6"}
        assert ledger["1"][1:] == ("month_02.csv", "Saúde", "B", "Ana", None, "Rio/RJ", dt.date(2025, 1, 31), dt.date(2025, 2, 3),
                                   Decimal("11.00"), Decimal("2.50"))
        assert ledger["6"].source_file == "month 01+.csv" and ledger["6"].traveler_name == 'Said "no"'
    load_ledger(spark, paths, ledger_path, quarantine)
    bad = spark.read.parquet(quarantine)
    assert sorted((r.trip_id, r.source_file) for r in bad.collect()) == [
        ("2", "month 01+.csv"), ("3", "month 01+.csv"), ("4", "month 01+.csv"), ("5", "month 01+.csv"), ("6", "month_02.csv")]
    assert bad.where("trip_id = '2'").first().destinations == "São; Paulo"


def test_no_files(spark, scratch):
    assert read_expense_files(spark, ["notes.txt"]).count() == 0
    assert load_ledger(spark, [], f"{scratch}/ledger", f"{scratch}/bad").count() == 0
