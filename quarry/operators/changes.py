"""Change requests against keyed tables: statuses, application and minimal change sets.

``product_change_status`` and ``apply_product_changes`` give the result of
running change requests one at a time in arrival order, without running them
one at a time: inserts never take an existing key and updates never remove
one, so the only order effect is that a key stops existing after its first
delete.  One aggregate finds each key's first delete; every change is then
assessed by comparing its position with that delete.  The aggregate is
partial-then-final, so a key with a third of all changes is reduced before
its shuffle.

``minimal_changes`` / ``apply_cell_changes`` implement a rule as a set of
``(key, column, old, new)`` cells that differ, and apply such a set with one
join; running the rule on the result yields nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.json_text import has_key, is_object, keys_allowed
from quarry.operators.order import rank_in_group


def _order(received: str, change_id: str) -> Column:
    return F.struct(F.col(received), F.col(change_id))


def product_change_status(
    changes: DataFrame,
    catalog_keys: DataFrame,
    key: str = "product_id",
    allowed_update_keys: Sequence[str] = ("name",),
) -> DataFrame:
    """``(change_id, op, key, received_at, body, status)`` with status applied / not found / invalid."""
    order = _order("received_at", "change_id")
    deletes = changes.filter(F.col("op") == "delete").select(key, order.alias("__delete"), F.lit(False).alias("__known"))
    known = catalog_keys.select(key, F.lit(True).alias("__known"))
    lookup = deletes.unionByName(known, allowMissingColumns=True).filter(F.col(key).isNotNull()).groupBy(key)
    lookup = lookup.agg(F.min("__delete").alias("__first_delete"), F.bool_or("__known").alias("__known"))
    # Inserts and changes without a key need no lookup; in the join they would all meet in one task.
    keyed = F.col(key).isNotNull() & ~F.col("op").eqNullSafe("insert")
    assessed = changes.filter(keyed).join(lookup, key, "left").unionByName(changes.filter(~keyed), allowMissingColumns=True)
    exists_now = (
        F.col(key).isNotNull()
        & F.coalesce(F.col("__known"), F.lit(False))
        & (F.col("__first_delete").isNull() | (order <= F.col("__first_delete")))
    )
    # A delete is assessed against the table before itself, so "<=" lets the
    # first delete of a key apply; every later change finds the key gone.
    is_delete = F.col("op") == "delete"
    status = (
        F.when(F.col("op") == "insert", F.lit("applied"))
        .when(F.col("op") == "update",
              F.when(~exists_now, F.lit("not found"))
              .when(~keys_allowed(F.col("body"), allowed_update_keys), F.lit("invalid"))
              .otherwise(F.lit("applied")))
        .when(is_delete, F.when(exists_now, F.lit("applied")).otherwise(F.lit("not found")))
        .otherwise(F.lit("invalid"))
    )
    return assessed.select("change_id", "op", key, "received_at", "body", status.alias("status"))


def apply_product_changes(catalog: DataFrame, assessed: DataFrame, key: str = "product_id") -> DataFrame:
    """The catalogue after the applied changes: deletes removed, names updated, inserts added.

    An update sets ``product_name`` to the body's ``name`` (null included) when
    the key is present; the last applied such update of a key wins.  Inserts
    get a null key and take name, description and price from their body.
    """
    applied = assessed.filter(F.col("status") == "applied")
    deleted = applied.filter(F.col("op") == "delete").select(key)
    renames = (
        _renames(applied, key)
        .select(key, _order("received_at", "change_id").alias("__o"), F.col("product_name").alias("__name"))
        .groupBy(key)
        .agg(F.max_by("__name", "__o").alias("__name"), F.lit(True).alias("__renamed"))
    )
    kept = catalog.join(deleted, key, "left_anti").join(renames, key, "left")
    kept = kept.select(
        F.col(key),
        F.when(F.col("__renamed"), F.col("__name")).otherwise(F.col("product_name")).alias("product_name"),
        "product_description",
        "product_price",
    )
    return kept.unionByName(_inserted(applied, key).select(kept.columns))


def _renames(applied: DataFrame, key: str) -> DataFrame:
    """Updates that set the name, to a text or to null."""
    name = F.try_element_at(F.from_json(F.col("body"), "map<string,string>"), F.lit("name"))
    updates = applied.filter((F.col("op") == "update") & has_key(F.col("body"), "name"))
    return updates.select(key, "change_id", "received_at", name.alias("product_name"))


def _inserted(applied: DataFrame, key: str) -> DataFrame:
    """Inserted products, which have a null key, with the change that made them."""
    fields, body_ok = F.from_json(F.col("body"), "map<string,string>"), is_object(F.col("body"))
    get = lambda name: F.when(body_ok, F.try_element_at(fields, F.lit(name)))
    return applied.filter(F.col("op") == "insert").select(
        F.lit(None).cast("long").alias(key),
        "change_id",
        "received_at",
        get("name").alias("product_name"),
        get("description").alias("product_description"),
        get("price").try_cast("double").try_cast("int").alias("product_price"),
    )


def product_versions(catalog: DataFrame, assessed: DataFrame, key: str = "product_id") -> DataFrame:
    """Every version that a product has had, with the time from which and until which it was valid.

    A catalogue product begins with a version without ``change_id`` and
    ``valid_from``.  A rename to the same name starts no version.  Each event of a
    product is numbered and joined with the one before or after it, so that a
    product with a large part of all changes is spread over many tasks.
    """
    applied = assessed.filter(F.col("status") == "applied")
    in_order = [F.col("received_at").asc_nulls_first(), F.col("change_id").asc_nulls_first()]
    first = catalog.select(key, F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("timestamp").alias("received_at"), "product_name")
    names = rank_in_group(first.unionByName(_renames(applied, key)), key, in_order)
    before = names.select(key, (F.col("position") + 1).alias("position"), F.col("product_name").alias("__before"))
    renamed = (F.col("position") == 1) | ~F.col("product_name").eqNullSafe(F.col("__before"))
    started = names.join(before, [key, "position"], "left").filter(renamed).select(*first.columns, F.lit(False).alias("__ends"))

    deleted = applied.filter(F.col("op") == "delete").select(key, "change_id", "received_at", F.lit(True).alias("__ends"))
    events = rank_in_group(started.unionByName(deleted, allowMissingColumns=True), key, in_order)
    after = events.select(key, (F.col("position") - 1).alias("position"), F.col("received_at").alias("valid_to"))
    versions = events.filter(~F.col("__ends")).join(after, [key, "position"], "left")
    versions = versions.join(catalog.select(key, "product_description", "product_price"), key)
    columns = [key, "change_id", "product_name", "product_description", "product_price", F.col("received_at").alias("valid_from")]
    return versions.select(*columns, "valid_to").unionByName(_inserted(applied, key).select(*columns, F.lit(None).cast("timestamp").alias("valid_to")))


def minimal_changes(table: DataFrame, key: str, column: str, rule: Column, new_value: str) -> DataFrame:
    """``(key, column_name, old_value, new_value)`` where ``rule`` holds and the cell differs.

    A null or empty cell counts as different from ``new_value``.
    """
    cell = F.col(column)
    needs = F.coalesce(rule, F.lit(False)) & ~cell.eqNullSafe(F.lit(new_value))
    return table.filter(needs).select(
        F.col(key), F.lit(column).alias("column_name"), cell.alias("old_value"), F.lit(new_value).alias("new_value")
    )


def apply_cell_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a ``(key, column_name, old_value, new_value)`` set with one join; other rows stay as they are."""
    per_row = changes.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "new_value"))).alias("__set"))
    joined = table.join(per_row, key, "left")
    cols = []
    for name, dtype in table.dtypes:
        if name == key:
            cols.append(F.col(name))
            continue
        hit = F.coalesce(F.map_contains_key(F.col("__set"), F.lit(name)), F.lit(False))
        cols.append(F.when(hit, F.col("__set")[name].cast(dtype)).otherwise(F.col(name)).alias(name))
    return joined.select(*cols)
