"""Monthly estimates of distinct identifiers against exact sets."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timezone

from conftest import LINE_SCHEMA, write_lines

from linkforge.operators.growth import monthly_growth
from linkforge.operators.records import normalized_records
from linkforge.operators.staging import classify_lines, staged_rows
from linkforge.plans.growth import identifier_growth_approx, summarize_deliveries
from linkforge.plans.load import SOURCE_NAMES, Load


def exact(spark, tables: str) -> dict:
    load = Load(spark, tables)
    staged = {s: staged_rows(classify_lines(load.lines(s), s), s, keep_landed_at=True) for s in SOURCE_NAMES}
    seen = defaultdict(lambda: defaultdict(set))
    for r in normalized_records(staged, "landed_at").selectExpr("source_system", "unix_seconds(landed_at) AS at", "e", "p", "kn", "kc").collect():
        month = datetime.fromtimestamp(r["at"], timezone.utc).date().replace(day=1)
        for kind, value in (("email", r.e), ("phone", r.p), ("name_city", (r.kn, r.kc) if r.kn and r.kc else "")):
            if value:
                seen[r.source_system, kind][month].add(value)
    return {(*key, m): (len(months[m]), len(set().union(*(v for n, v in months.items() if n <= m)))) for key, months in seen.items() for m in months}


def test_later_deliveries_add_only_their_own_summaries(spark, tmp_path):
    """People made up for the test. A replaced line still counts, and a repeated file adds nobody."""
    tables, store = str(tmp_path / "tables"), str(tmp_path / "store")
    write_lines(spark, tables, {"naukri": {"a.csv": ["h", "Asha,a@ex.com,9000000001,pune,1,2,,sql", "Bina,b@ex.com,,,,,,", ",,,"]}})
    assert summarize_deliveries(spark, tables, store).count() == 3

    def land(when: datetime, *lines: str) -> None:
        rows = [("a.csv", n, line, when) for n, line in enumerate(["h", *lines], 1)]
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(f"{tables}/applicant_lines.parquet")

    land(datetime(2026, 3, 9), "Asha,a@ex.com,9000000001,pune,1,2,,sql", "Bina,b@ex.com,,,,,,")
    land(datetime(2026, 5, 1), "Asha,new@ex.com,9000000001,pune,1,2,,sql")
    assert summarize_deliveries(spark, tables, store).count() == 3 + 3 + 3
    summaries = summarize_deliveries(spark, tables, store)
    assert summaries.count() == 9
    got = {(r.id_kind, r.month): (r.in_month, r.to_date) for r in monthly_growth(summaries).collect()}
    march, may = date(2026, 3, 1), date(2026, 5, 1)
    assert got == {("email", march): (2, 2), ("phone", march): (1, 1), ("name_city", march): (1, 1),
                   ("email", may): (1, 3), ("phone", may): (1, 1), ("name_city", may): (1, 1)}
