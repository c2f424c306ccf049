"""Stored tables are replaced by a new version, and raw CSV files load by their header names."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from shelflife.plans import queries as q


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    # Made-up rows: a second header line, both date forms, a junk date, quotes and line breaks.
    files = {
        "products": 'PRODUCTID,CATEGORY,SUBCATEGORY\nP1,"Home, ""old""",Pans\nP2,,"two\nlines"\nP1,"Home, ""old""",Pans\n',
        "product_returns": "RETURN_DATE,PRODUCT_ID,RETURN_ID,STATE,C5\nReturn_Date,Product_ID,Return_ID,State,Abbreviation\n"
                           "8/29/2024,P1,7,Ohio,OH\n2/30/2024,P1,8,Ohio,OH\n,P2,9, Ohio ,\n",
        "return_statuses": "STATUS,RETURN_ID,COMPLETION_DATE\nOpen,7,\nClosed,9,9/1/2024\n",
        "calendar_days": "CAL_DAY,IS_HOLIDAY,IS_WEEKEND\n2024-01-01,1,0\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    rows = q.returned_products_from_csv(spark, str(tmp_path)).collect()
    got = {(r.product_id, r.return_id, str(r.return_date), r.state, r.category, r.sub_category, r.status, str(r.completion_date)) for r in rows}
    assert len(rows) == 2 and got == {
        ("P1", 7, "2024-08-29", "Ohio", 'Home, "old"', "Pans", "Open", "None"),
        ("P2", 9, "None", " Ohio ", None, "two\nlines", "Closed", "2024-09-01")}
