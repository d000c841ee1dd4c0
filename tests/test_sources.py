"""CSV deliveries read like the Parquet tables."""

from __future__ import annotations

import os
import tempfile

from riskloom.sources.csv import read_client_features_csv, read_csv_table


def test_clean_table_csv_with_awkward_names(spark):
    folder = tempfile.mkdtemp(prefix="riskloom-csv-")
    path = os.path.join(folder, "clean.csv")
    # A made-up two-row export; one name has a comma and must be quoted.
    with open(path, "w") as fh:
        fh.write('index,SK_ID_CURR,"NAME_TYPE_SUITE_Spouse, partner",DAYS_BIRTH,TARGET\n')
        fh.write("0,100002.0,1.0,-9461.0,1.0\n")
        fh.write("1,100003.0,0.0,-16765.0,\n")
    df = read_client_features_csv(spark, path)
    assert df.columns == ["index", "SK_ID_CURR", "NAME_TYPE_SUITE_Spouse, partner", "DAYS_BIRTH",
                          "TARGET"]
    rows = df.orderBy("index").collect()
    assert rows[0]["SK_ID_CURR"] == 100002.0 and rows[1]["TARGET"] is None
    assert dict(df.dtypes)["index"] == "bigint"
    assert read_csv_table(spark, path, limit=1).count() == 1
