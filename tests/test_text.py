"""Names, date text and per-municipality outputs checked against plain
Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import unicodedata

from pyspark.sql import functions as F
from vigia.functions.dates import format_ddmmyyyy, parse_user_date
from vigia.plans import admissions


def clean_python(name):
    if name is None:
        return "unknown"
    ascii_only = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    kept = re.sub(r"[^A-Za-z0-9\s]", "", ascii_only).strip()
    return re.sub(r"\s", "_", kept)


def parse_python(text):
    t = (text or "").strip()
    layouts = [(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%d/%m/%Y"), (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "%Y-%m-%d"),
               (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "%Y/%m/%d"), (r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}$", "%Y.%m.%d"),
               (r"^[0-9]{8}$", "%Y%m%d")]
    for pattern, layout in layouts:
        if re.match(pattern, t):
            try:
                return dt.datetime.strptime(t, layout).date()
            except ValueError:
                return None
    if re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?$", t):
        try:
            return dt.date.fromisoformat(t[:10])
        except ValueError:
            return None
    return None


def test_date_text_matches_python(spark):
    texts = ["05/03/2023", "5/3/2023", "2023-03-05", "2023/03/05", "2023.3.5", "20230305",
             "2023-03-05T10:00", "31/02/2023", "2023-13-01", "March 5", "", None, " 05/03/2023 "]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select("text", parse_user_date(F.col("text")).alias("d"),
                    format_ddmmyyyy(parse_user_date(F.col("text"))).alias("f")).collect()
    for r in got:
        want = parse_python(r["text"])
        assert r["d"] == want, r["text"]
        assert r["f"] == (want.strftime("%d/%m/%Y") if want else None)


def test_panel_outputs_named_and_complete(spark, small):
    out = tempfile.mkdtemp(prefix="panels-") + "/p"
    start, end = "2023-12-01", "2023-12-31"
    written = admissions.write_panel(spark, small, disease=" Asma ", start=start, end=end,
                                     out_path=out).collect()
    dim = admissions.municipality_dim(spark, small).collect()
    assert len(written) == len({r["codigo_ibge"] for r in dim})
    names = {r["codigo_ibge"]: clean_python(r["name_muni"]) for r in dim}
    for r in written:
        assert r["rows"] == 31
        assert r["output_name"] == f"{r['codigo_ibge']}_{names[r['codigo_ibge']]}_asma"
