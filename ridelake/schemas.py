"""Declared schemas and column orders of every layer.

Feed replies are JSON with a fixed shape, so every reader declares its schema
instead of inferring it: inference costs an extra pass over the data and gives
the wrong types when a whole snapshot holds only empty lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One stop as the feed returns it: code, name, address, latitude, longitude.
STOP_ELEMENT = T.StructType(
    [
        T.StructField("cp", T.LongType()),
        T.StructField("np", T.StringType()),
        T.StructField("ed", T.StringType()),
        T.StructField("py", T.DoubleType()),
        T.StructField("px", T.DoubleType()),
    ]
)

# One vehicle as the feed returns it: prefix, accessible, capture time (text),
# latitude, longitude.
VEHICLE_ELEMENT = T.StructType(
    [
        T.StructField("p", T.StringType()),
        T.StructField("a", T.BooleanType()),
        T.StructField("ta", T.StringType()),
        T.StructField("py", T.DoubleType()),
        T.StructField("px", T.DoubleType()),
    ]
)

LINE_FIELDS = ["cl", "lc", "lt", "sl", "tl", "tp", "ts"]

# A line record of the line-search reply.
LINE_RECORD = T.StructType(
    [
        T.StructField("cl", T.LongType()),
        T.StructField("lc", T.BooleanType()),
        T.StructField("lt", T.StringType()),
        T.StructField("sl", T.LongType()),
        T.StructField("tl", T.LongType()),
        T.StructField("tp", T.StringType()),
        T.StructField("ts", T.StringType()),
    ]
)

# Raw tables as the ingestion jobs receive them.
ROUTE_LINES = T.StructType([T.StructField("snapshot_ts", T.TimestampType())] + list(LINE_RECORD.fields))

STOP_LISTS = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("cl", T.StringType()),
        T.StructField("paradas", T.ArrayType(STOP_ELEMENT)),
    ]
)

POSITION_POLLS = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("cl", T.StringType()),
        T.StructField("hr", T.StringType()),
        T.StructField("vs", T.ArrayType(VEHICLE_ELEMENT)),
    ]
)

FEED_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]
)

POLL_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]
)

CORRIDORS = T.StructType([T.StructField("cc", T.LongType()), T.StructField("nc", T.StringType())])

CORRIDOR_STOPS = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("cc", T.StringType()),
        T.StructField("paradas", T.ArrayType(STOP_ELEMENT)),
    ]
)

RAW_TABLES = {
    "route_lines": ROUTE_LINES,
    "stop_lists": STOP_LISTS,
    "position_polls": POSITION_POLLS,
    "feed_replies": FEED_REPLIES,
    "poll_replies": POLL_REPLIES,
    "corridors": CORRIDORS,
    "corridor_stops": CORRIDOR_STOPS,
}

# Bronze datasets: the folder name of each raw feed under the bronze root.
BRONZE_DATASETS = {
    "linhas": "route_lines",
    "paradas_by_linha": "stop_lists",
    "posicao_by_linha": "position_polls",
}

# Bronze record shapes: the snapshot time lives in the folder name, not the record.
BRONZE_SCHEMAS = {
    "linhas": LINE_RECORD,
    "paradas_by_linha": T.StructType([f for f in STOP_LISTS.fields if f.name != "snapshot_ts"]),
    "posicao_by_linha": T.StructType([f for f in POSITION_POLLS.fields if f.name != "snapshot_ts"]),
}

# Silver tables.
SILVER_LINES = T.StructType(
    list(LINE_RECORD.fields)
    + [T.StructField("date", T.DateType()), T.StructField("snapshot_ts", T.TimestampType())]
)

SILVER_STOPS = T.StructType(
    [
        T.StructField("cl", T.LongType()),
        T.StructField("cp", T.LongType()),
        T.StructField("np", T.StringType()),
        T.StructField("ed", T.StringType()),
        T.StructField("py", T.DoubleType()),
        T.StructField("px", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("snapshot_ts", T.TimestampType()),
    ]
)

SILVER_POSITIONS = T.StructType(
    [
        T.StructField("cl", T.LongType()),
        T.StructField("hr", T.StringType()),
        T.StructField("p", T.StringType()),
        T.StructField("a", T.BooleanType()),
        T.StructField("ta", T.TimestampType()),
        T.StructField("py", T.DoubleType()),
        T.StructField("px", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("snapshot_ts", T.TimestampType()),
    ]
)

# Feed codes and their readable gold names, in gold column order after the
# join keys.  The stop coordinates are renamed before the join so that they
# do not clash with the vehicle's.
GOLD_RENAMES = {
    "cl": "codigo_linha",
    "date": "date",
    "hr": "hora_extracao_api",
    "p": "prefixo_veiculo",
    "a": "acessibilidade",
    "ta": "loc_capturada_hora",
    "py": "latitude",
    "px": "longitude",
    "cp": "codigo_parada",
    "np": "nome_parada",
    "ed": "endereco_parada",
    "stop_py": "latitude_parada",
    "stop_px": "longitude_parada",
    "lc": "circular",
    "lt": "prefixo_numero",
    "sl": "sentido",
    "tl": "sufixo_numero",
    "tp": "letreiro_term_principal",
    "ts": "letreiro_term_secundario",
}

GOLD = T.StructType(
    [
        T.StructField("codigo_linha", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("hora_extracao_api", T.StringType()),
        T.StructField("prefixo_veiculo", T.StringType()),
        T.StructField("acessibilidade", T.BooleanType()),
        T.StructField("loc_capturada_hora", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("codigo_parada", T.LongType()),
        T.StructField("nome_parada", T.StringType()),
        T.StructField("endereco_parada", T.StringType()),
        T.StructField("latitude_parada", T.DoubleType()),
        T.StructField("longitude_parada", T.DoubleType()),
        T.StructField("circular", T.BooleanType()),
        T.StructField("prefixo_numero", T.StringType()),
        T.StructField("sentido", T.LongType()),
        T.StructField("sufixo_numero", T.LongType()),
        T.StructField("letreiro_term_principal", T.StringType()),
        T.StructField("letreiro_term_secundario", T.StringType()),
    ]
)

GOLD_COLUMNS = [f.name for f in GOLD.fields]

# Endpoints of the feed.
LINE_SEARCH = "/Linha/Buscar"
STOPS_BY_LINE = "/Parada/BuscarParadasPorLinha"
POSITIONS_BY_LINE = "/Posicao/Linha"
ARRAY_ENDPOINTS = (LINE_SEARCH, STOPS_BY_LINE)
