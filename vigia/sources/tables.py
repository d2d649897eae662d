"""Readers of the landed input tables, with explicit schemas.

Each table is one Parquet dataset ``{tables_dir}/{name}.parquet`` (a file or a
folder of files).  Reading with a declared schema keeps jobs independent of
schema inference and lets Catalyst prune columns and push filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L, _F, _B = (T.StringType(), T.DoubleType(), T.IntegerType(),
                          T.LongType(), T.DateType(), T.BooleanType())
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POINT = _schema(("lon", _D), ("lat", _D))
RING_PART = _schema(("part", _I), ("hole", _B), ("ring", T.ArrayType(POINT)))

AEROSOL_VARIABLES = [
    "organiccarbonbiofuelemissions", "organiccarbonbiogenicemissions", "organiccarbonanthropogenicemissions",
    "organiccarbonbiomassburningemissions", "blackcarbonbiomassburning", "blackcarbonbiofuel", "so2antropogenico",
    "so4antropogenico", "so2biomassburning", "blackcarbonantrogonenico", "comerra2", "o3merra2", "aodterramodis",
]

SCHEMAS: dict[str, T.StructType] = {
    "municipalities": _schema(
        ("muni_file", _S), ("code_muni", _S), ("sidecar_code", _S), ("name_muni", _S),
        ("abbrev_state", _S), ("polygons", T.ArrayType(RING_PART))),
    "weather_stations": _schema(
        ("cd_station", _S), ("station_name", _S), ("tp_station", _S), ("cd_wsi", _S),
        ("latitude", _D), ("longitude", _D), ("dt_inicio_operacao", _F),
        ("dt_fim_operacao", _F)),
    "station_readings": _schema(
        ("station_code", _S), ("data", _S), ("hora_utc", _S), ("rad_glo", _S), ("chuva", _S),
        ("tem_max", _S), ("tem_min", _S), ("tem_ins", _S), ("umd_min", _S), ("umd_ins", _S),
        ("ven_vel", _S), ("source_file", _S)),
    "admissions": _schema(
        ("n_aih", _S), ("uf", _S), ("ano_cmpt", _I), ("mes_cmpt", _I), ("munic_res", _S),
        ("dt_inter", _S), ("diag_princ", _S), ("sexo", _S), ("morte", _S), ("idade", _S),
        ("cod_idade", _S)),
    "air_monitors": _schema(("code", _L), ("name", _S), ("lat", _D), ("lon", _D)),
    "qualar_pages": _schema(
        ("page_id", _L), ("monitor_code", _L), ("pollutant", _S), ("requested_from", _F),
        ("requested_to", _F), ("fetched_at", _TS), ("html", _S)),
    "reanalysis_hourly": _schema(
        ("valid_time", _TS), ("latitude", _D), ("longitude", _D), ("expver", _I),
        ("ssr", _D), ("str", _D), ("blh", _D)),
    "swath_pixels": _schema(
        ("granule_id", _S), ("product", _S), ("time_utc", _TS), ("latitude", _D),
        ("longitude", _D), ("qa_value", _D), ("column_value", _D)),
    "aerosol_hourly": _schema(
        ("valid_time", _TS), ("latitude", _D), ("longitude", _D), *[(v, _D) for v in AEROSOL_VARIABLES]),
    "gas_grids": _schema(
        ("granule_id", _S), ("product", _S), ("date", _F), ("latitude", _D), ("longitude", _D),
        ("column_amount", _D)),
    "aod_rasters": _schema(
        ("granule_id", _S), ("date", _F), ("h", _I), ("v", _I), ("orbit", _I), ("row_no", _I), ("fill_value", _I),
        ("scale_factor", _D), ("add_offset", _D), ("optical_depth", T.ArrayType(_I))),
    "station_files": _schema(("file_id", _L), ("archive", _S), ("member", _S), ("content", _S)),
    "oni_lines": _schema(("line_no", _I), ("line", _S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; known tables get their declared schema.

    Dates of timestamps are UTC dates throughout, so the session's time zone
    is set to UTC when it is anything else.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def table_files(tables_dir: str, name: str) -> str:
    """A path pattern matching exactly the table's Parquet file or folder.

    File streams need a folder or a pattern; the one-character class makes
    the path a pattern without widening what it matches, so a table landed
    as a single file can be streamed as well as a folder of arriving files.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
