"""Tool calls of chats joined with their results, ordered, checked and written as JSON.

A call may use the results of earlier calls.  Calls and results meet in a hash join
on conversation and call id; a call's step is one more than the highest step it
waits for; its arguments are compared with the tool's parameters; and the whole is
written as canonical JSON: no blanks, object keys in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root

_KEY = ["conv_id", "call_id"]


def steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of all calls that can run.

    Calls that wait for nothing are step 0.  Calls that wait for an id that nobody
    called, or for each other, never run and are left out.
    """
    waits = (calls.select(*_KEY, F.explode(F.array_distinct("after")).alias("needed")).checkpoint())
    done = calls.select(*_KEY, F.coalesce(F.size(F.array_distinct("after")), F.lit(0)).alias("n"))
    open_calls = done.where("n > 0").checkpoint()
    done = done.where("n <= 0").select(*_KEY, F.lit(0).alias("step")).checkpoint()
    new, step = done, 0
    while not new.isEmpty():
        # Only calls that wait for one of the last step can have become ready.
        step += 1
        touched = waits.join(new.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]).select(*_KEY).distinct()
        ready = (waits.join(touched, _KEY).join(done.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"])
                 .groupBy(*_KEY).count())
        new = (open_calls.join(ready, _KEY).where("count = n").select(*_KEY, F.lit(step).alias("step"))
               .checkpoint())
        done = done.union(new).checkpoint()
    return done


def argument_errors(spark: SparkSession, calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and sorted ``errors`` of calls whose arguments are wrong."""
    given = (calls.select(*_KEY, "tool", "arguments")
             .lateralJoin(spark.tvf.variant_explode(F.col("arguments").outer()))
             .select(*_KEY, "tool", F.col("key").alias("name"), F.schema_of_variant("value").alias("found")))
    wanted = calls.select(*_KEY, "tool").join(parameters, "tool")
    kind = (F.when(F.col("found") == "BIGINT", "integer").when(F.col("found").rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
            .when(F.col("found") == "STRING", "string").when(F.col("found") == "BOOLEAN", "boolean").otherwise("other"))
    fits = (kind == F.col("type")) | ((kind == "integer") & (F.col("type") == "number"))
    error = (F.when(F.col("type").isNull(), F.concat(F.lit("unknown "), "name"))
             .when(F.col("found").isNull(), F.when(F.col("required"), F.concat(F.lit("missing "), "name")))
             .when(~fits, F.concat(F.lit("wrong type "), "name")))
    return (given.join(wanted, [*_KEY, "tool", "name"], "full").select(*_KEY, error.alias("error"))
            .where("error is not null").groupBy(*_KEY).agg(F.sort_array(F.collect_set("error")).alias("errors")))


def link(spark: SparkSession, calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row for each call: its ``step``, whether it is ``valid``, ``errors`` and ``json``.

    ``calls``: ``conv_id``, ``call_id``, ``tool``, ``arguments`` (JSON text) and ``after``
    (ids of the calls it waits for, or null).  ``results``: ``conv_id``, ``call_id`` and
    ``content``.  ``parameters``: ``tool``, ``name``, ``type`` and ``required``.

    Repeated calls and results of one id count once, the least by value.  Calls
    without an id are left out, as are results that nobody asked for.  ``step`` is null
    for a call that can't run.  Arguments that aren't a JSON object are an error.
    """
    checkpoint_root(spark)
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    calls = (calls.where("conv_id is not null and call_id is not null")
             .groupBy(*_KEY).agg(F.min(F.struct("tool", "arguments", "after")).alias("call")).select(*_KEY, "call.*")
             .select(*_KEY, "tool", "after", is_object.alias("is_object"), F.when(is_object, parsed).alias("arguments"))
             .checkpoint())
    results = results.groupBy(*_KEY).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    known = parameters.select("tool").distinct().withColumn("known", F.lit(True))
    linked = (calls.join(results, _KEY, "left").join(steps(calls), _KEY, "left").join(known, "tool", "left")
              .join(argument_errors(spark, calls.where("is_object"), parameters), _KEY, "left"))
    no = F.array().cast("array<string>")
    errors = F.concat(F.when(F.col("known"), F.coalesce("errors", no)).otherwise(F.array(F.lit("unknown tool"))),
                      F.when(F.col("is_object"), no).otherwise(F.array(F.lit("arguments are no object"))),
                      F.when(F.col("answered"), no).otherwise(F.array(F.lit("no result"))),
                      F.when(F.col("step").isNotNull(), no).otherwise(F.array(F.lit("never runs"))))
    text = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), F.col("content").alias("result"), "step", "tool"))
    return linked.select(*_KEY, "step", "tool", errors.alias("errors"), text.alias("json")).withColumn("valid", F.size("errors") == 0)
