"""Column expressions for shopping-session records of the event stream.

A raw record is (shard_id, sequence_number, partition_key, arrival_ts, data);
``data`` is one session as JSON text, or that text wrapped in base64.  Every
step here is a built-in expression, so decoding and enrichment run inside
whole-stage code generation, identically in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIRED_KEYS = ("session_id", "country", "browse_history")
# An integer quantity: optional blanks, optional sign, ASCII digits, optional blanks.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# One without blanks that surely fits a bigint, as nearly all are.
SHORT_INTEGER_TEXT = r"^[+-]?[0-9]{1,18}\z"
COUNT_FIELDS = ("overall_product_quantity", "overall_in_shopping_cart", "total_different_products")


def json_text(data: Column) -> Column:
    """The text of a record's JSON object, unwrapped from base64 if need be; null without one."""
    unwrapped = _unwrapped(data)
    return F.when(_whole_object(data).isNotNull(), data).when(_whole_object(unwrapped).isNotNull(), unwrapped)


def _unwrapped(data: Column) -> Column:
    return F.try_validate_utf8(F.try_to_binary(data, F.lit("base64")).cast("string"))


def json_object(data: Column) -> Column:
    """The JSON object of a record as a variant: ``data`` itself when it is a JSON object,
    else its base64 decoding when that is UTF-8 text of one, else null.  An object
    that repeats a name isn't one."""
    return F.coalesce(_whole_object(data), _whole_object(_unwrapped(data)))


def _whole_object(text: Column) -> Column:
    """The parsed text if all of it is one object, else null.

    The parser ignores what follows a finished value.  So the text is parsed as the
    first of two list elements: the second, a hash of the text, is only found there if
    nothing in the text ends the list early.  Text that doesn't open an object isn't parsed."""
    mark = F.xxhash64(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    opened = F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{"))
    return _once(F.when(opened, parsed), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == mark, F.try_variant_get(v, "$[0]", "variant")))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _as(value: Column, kinds: str, as_type: str) -> Column:
    """A JSON value as ``as_type``, null when it is missing or of another kind."""
    return F.when(F.schema_of_variant(value).rlike(f"^({kinds})"), F.try_variant_get(value, "$", as_type))


_NUMBERS = "BIGINT|DECIMAL|DOUBLE"
_ENTRY = "struct<product_code:variant,quantity:variant,in_shopping_cart:variant>"
_SESSION = ("struct<session_id:variant,customer_number:variant,city:variant,country:variant,credit_limit:variant,"
            f"browse_history:array<{_ENTRY}>>")


def parse_session(json: Column) -> Column:
    """Typed session struct; missing or mistyped fields are null, unknown ones dropped.
    A quantity given as a number becomes its text (3 becomes '3')."""
    def entry(e: Column) -> Column:
        return F.struct(_as(e["product_code"], "STRING", "string").alias("product_code"),
                        _as(e["quantity"], f"STRING|{_NUMBERS}", "string").alias("quantity"),
                        _as(e["in_shopping_cart"], "BOOLEAN", "boolean").alias("in_shopping_cart"))

    def session(s: Column) -> Column:
        return F.when(s.isNotNull(), F.struct(
            _as(s["session_id"], "STRING", "string").alias("session_id"),
            _as(s["customer_number"], "BIGINT", "bigint").alias("customer_number"),
            _as(s["city"], "STRING", "string").alias("city"), _as(s["country"], "STRING", "string").alias("country"),
            _as(s["credit_limit"], _NUMBERS, "decimal(10,2)").alias("credit_limit"),
            F.transform(s["browse_history"], entry).alias("browse_history")))
    return _once(F.try_variant_get(json, "$", _SESSION), session)


def missing_required(json: Column) -> Column:
    """Whether a required field is absent; one that is null is there."""
    missing = [F.try_variant_get(json, f"$.{k}", "variant").isNull() for k in REQUIRED_KEYS]
    return missing[0] | missing[1] | missing[2]


def _qty(entry: Column) -> Column:
    return F.trim(entry["quantity"]).try_cast("bigint")


def quantities(json: Column) -> Column:
    """The browse history with nothing but each entry's quantity, whatever its kind, as text."""
    return F.try_variant_get(json, "$.browse_history", "array<struct<quantity:string>>")


def bad_quantity(history: Column) -> Column:
    """True when some entry's quantity is not an integer."""
    return F.coalesce(F.exists(history, lambda x: ~F.coalesce(
        x["quantity"].rlike(SHORT_INTEGER_TEXT) | (x["quantity"].rlike(INTEGER_TEXT) & _qty(x).isNotNull()),
        F.lit(False))), F.lit(False))


def total_quantity(history: Column) -> Column:
    return F.coalesce(F.aggregate(history, F.lit(0).cast("bigint"), lambda acc, x: acc + _qty(x)),
                      F.lit(0).cast("bigint"))


def cart_quantity(history: Column) -> Column:
    in_cart = F.filter(history, lambda x: F.coalesce(x["in_shopping_cart"], F.lit(False)))
    return total_quantity(in_cart)


def product_entries(history: Column) -> Column:
    """What each entry that names a product adds to its demand: product_code, sessions (1 for
    the session's first entry of that product, else 0), quantity and cart_quantity."""
    codes = F.transform(history, lambda x: x["product_code"])
    entries = F.transform(history, lambda x, i: F.struct(
        x["product_code"].alias("product_code"),
        F.when(F.array_position(codes, x["product_code"]) == i + 1, 1).otherwise(0).alias("sessions"),
        _qty(x).alias("quantity"), F.when(x["in_shopping_cart"], _qty(x)).otherwise(0).alias("cart_quantity")))
    return F.filter(entries, lambda x: x["product_code"].isNotNull())


def products_shown(history: Column) -> Column:
    """Each product of a history once: product_code, and in_cart if any of its entries is in the cart."""
    codes = F.array_distinct(F.filter(F.transform(history, lambda x: x["product_code"]), lambda c: c.isNotNull()))
    carted = F.transform(F.filter(history, lambda x: x["in_shopping_cart"]), lambda x: x["product_code"])
    return F.transform(codes, lambda c: F.struct(c.alias("product_code"), F.exists(carted, lambda x: F.coalesce(x == c, F.lit(False))).alias("in_cart")))


def product_count(history: Column) -> Column:
    """Number of history entries, repeats counted; 0 for an empty or null history."""
    return F.coalesce(F.size(history), F.lit(0)).cast("int")


def route(country: Column, home: str = "USA") -> Column:
    return F.when(country == F.lit(home), F.lit(home)).otherwise(F.lit("International"))


def pick_index(session_id: Column, size: Column, seed: int = 42) -> Column:
    """Repeatable pseudo-random position in [0, size): the first 8 hex digits of
    md5('<session_id>:<seed>') modulo size.  Depends only on the session and seed."""
    h = F.conv(F.substring(F.md5(F.concat(session_id, F.lit(f":{seed}"))), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, size.cast("bigint"))


def iso_timestamp(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
