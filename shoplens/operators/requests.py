"""Scoring requests: validation, field extraction and scoring, on a table or a stream.

All steps are column expressions and one model transform, so the same code runs on a
batch table of requests and on a streaming DataFrame of request files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json as J
from shoplens.functions.text import strip_bom

FEATURES = ["feature_0", "feature_1", "feature_2", "feature_3", "feature_4"]


def _keep_repeated_keys(requests: DataFrame) -> None:
    """JSON objects may repeat a key; the last one counts."""
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checked_requests(requests: DataFrame, key: str = "request_id", body: str = "body",
                     fields: list[str] = FEATURES) -> DataFrame:
    """Key, ``error_code`` (null when valid) and each field as a lenient number.

    The body is parsed once per row; later steps read the parsed variant column, and
    Spark keeps it as one value instead of repeating the parse in every check.

    Error order: 'no_data' (null, empty, or JSON null/false/0/""/[]/{}), 'invalid_json',
    'not_object', 'missing_<field>' for the first absent field, 'not_numeric' when a field is
    not a finite number, a boolean or a numeric string.
    """
    text = strip_bom(F.col(body))
    _keep_repeated_keys(requests)
    stage1 = J.with_json(requests.select(key, F.col(body).isNull().alias("_null"), (text == "").alias("_blank"),
                                         text.alias("_text")), F.col("_text"), "_v")
    stage2 = stage1.selectExpr(f"`{key}`", "_null", "_blank", "_v", "schema_of_variant(_v) AS _t",
                               *[f"try_variant_get(_v, '$.{f}', 'variant') AS `_f_{f}`" for f in fields])
    stage3 = stage2.select(key, "_null", "_blank", "_v", "_t", J.kind_of("_t").alias("_kind"),
                           *[F.col(f"_f_{f}") for f in fields],
                           *[F.expr(f"schema_of_variant(`_f_{f}`)").alias(f"_t_{f}") for f in fields])
    stage3 = stage3.select("*", *[J.kind_of(f"_t_{f}").alias(f"_k_{f}") for f in fields])
    stage4 = stage3.select(key, "_null", "_blank", F.expr("_v IS NULL").alias("_bad"),
                           J.is_empty_value("_v", "_t").alias("_empty"), "_kind",
                           *[F.expr(f"`_f_{f}` IS NULL").alias(f"_absent_{f}") for f in fields],
                           *[J.lenient_value(f"_f_{f}", f"_k_{f}").alias(f"_r_{f}") for f in fields])
    stage4 = stage4.select(key, "_null", "_blank", "_bad", "_empty", "_kind",
                           *[f"_absent_{f}" for f in fields],
                           *[J.finite(f"_r_{f}").alias(f) for f in fields])
    error = ["CASE WHEN _null OR _blank THEN 'no_data'", "WHEN _bad THEN 'invalid_json'",
             "WHEN _empty THEN 'no_data'", "WHEN _kind != 'OBJECT' THEN 'not_object'"]
    error += [f"WHEN `_absent_{f}` THEN 'missing_{f}'" for f in fields]
    error += ["WHEN " + " OR ".join(f"`{f}` IS NULL" for f in fields) + " THEN 'not_numeric' END"]
    return stage4.select(key, F.expr(" ".join(error)).alias("error_code"), *fields)


def validate_requests(requests: DataFrame, key: str = "request_id", body: str = "body",
                      fields: list[str] = FEATURES) -> DataFrame:
    """Per request: error_code (null when valid) and the parsed fields as doubles when valid."""
    checked = checked_requests(requests, key, body, fields)
    valid = F.col("error_code").isNull()
    return checked.select(key, "error_code", *[F.when(valid, F.col(f)).alias(f) for f in fields])


def extract_json_fields(requests: DataFrame, key: str = "request_id", body: str = "body",
                        fields: list[str] = FEATURES) -> DataFrame:
    """Per request: number of top-level keys of an object body, and each field when it is a JSON number."""
    _keep_repeated_keys(requests)
    parsed = J.with_json(requests.select(key, strip_bom(F.col(body)).alias("_text")), F.col("_text"), "_v")
    v = F.col("_v")
    typed = parsed.select(key, v, (J.json_type(v) == "OBJECT").alias("_obj"),
                          *[J.field(v, f).alias(f"_f_{f}") for f in fields])
    n_keys = F.when(F.col("_obj"), F.size(F.json_object_keys(F.to_json(v)))).cast("int")
    return typed.select(key, n_keys.alias("n_keys"), *[
        F.when(F.col("_obj"), J.number_value(F.col(f"_f_{f}"))).alias(f) for f in fields])


def request_error_summary(requests: DataFrame, body: str = "body") -> DataFrame:
    """Requests per error code ('ok' for valid ones)."""
    checked = checked_requests(requests.select("request_id", body), "request_id", body)
    return (checked.select(F.coalesce(F.col("error_code"), F.lit("ok")).alias("error_code"))
            .groupBy("error_code").agg(F.count(F.lit(1)).alias("n")))


def score_requests(requests: DataFrame, model, key: str = "request_id", body: str = "body",
                   fields: list[str] = FEATURES) -> DataFrame:
    """Validate, then score valid requests with a fitted model taking a ``features`` vector.

    Valid requests answer status 200 with {"input": {...}, "prediction": n}; others status
    400 with {"error": code}.  Invalid rows pass the model with zeros and their prediction
    is discarded, so batch and stream share one plan without a join.
    """
    from pyspark.ml.feature import VectorAssembler

    checked = validate_requests(requests, key, body, fields)
    filled = checked.select(key, "error_code", *fields,
                            *[F.coalesce(F.col(f), F.lit(0.0)).alias(f"_in_{f}") for f in fields])
    assembled = VectorAssembler(inputCols=[f"_in_{f}" for f in fields], outputCol="features").transform(filled)
    scored = model.transform(assembled)
    valid = F.col("error_code").isNull()
    response = F.when(valid, F.to_json(F.struct(F.struct(*[F.col(f) for f in fields]).alias("input"),
                                                F.col("prediction").cast("bigint").alias("prediction")))) \
        .otherwise(F.to_json(F.struct(F.col("error_code").alias("error"))))
    status = F.when(valid, F.lit(200)).otherwise(F.lit(400)).cast("int")
    return scored.select(key, status.alias("status"), response.alias("response"))
