"""CSV sample export read back with exact names, JSON text and non-numeric covariate values."""

import math

from ashgrid.sources.tables import read_sample_csv


def test_read_sample_csv(spark, tmp_path):
    # Made-up export rows: an index, a label, quoted GeoJSON and awkward covariate values.
    text = (
        'system:index,SBS,Fire_year,.geo,dnbr,pisrdif_2021-11-22\n'
        '0001,mod,a_2020,"{""type"":""Point"",""coordinates"":[1,2]}",0.5,inf\n'
        '0002,High,a_2020,"{""type"":""Point"",""coordinates"":[3,4]}",NA,-inf\n'
        '0003,low,,,nan,0.25\n'
    )
    p = tmp_path / "samples.csv"
    p.write_text(text)
    df = read_sample_csv(spark, str(p))
    assert df.columns == ["system:index", "SBS", "Fire_year", ".geo", "dnbr", "pisrdif_2021-11-22"]
    rows = df.orderBy("system:index").collect()
    assert rows[0][".geo"] == '{"type":"Point","coordinates":[1,2]}'
    assert rows[0]["dnbr"] == 0.5 and rows[0]["pisrdif_2021-11-22"] == math.inf
    assert rows[1]["dnbr"] is None and rows[1]["pisrdif_2021-11-22"] == -math.inf
    assert math.isnan(rows[2]["dnbr"]) and rows[2]["Fire_year"] is None
    assert dict(df.dtypes)["dnbr"] == "double"
