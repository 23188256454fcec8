"""Customer and product masters: loading feeds, country codes and duplicate customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize, rank_keys
from tillbook.functions.money import MONEY
from tillbook.functions.text import clean_text

# Free-text country names accepted for each code, compared trimmed and ignoring case.
COUNTRY_ALIASES: Mapping[str, str] = {
    "UK": "GB", "BRITAIN": "GB", "GREAT BRITAIN": "GB", "UNITED KINGDOM": "GB", "ENGLAND": "GB",
    "EIRE": "IE", "IRELAND": "IE",
    "USA": "US", "U.S.A.": "US", "UNITED STATES": "US",
    "DEUTSCHLAND": "DE", "GERMANY": "DE",
    "FRANCE": "FR",
    "CANADA": "CA",
}

# Country codes and their English names.
COUNTRIES: Mapping[str, str] = {
    "US": "United States", "GB": "United Kingdom", "IE": "Ireland", "DE": "Germany", "FR": "France", "CA": "Canada",
}

NEW_ID_BASE = 100000


def _lookup(text: Column, table: Mapping[str, str]) -> Column:
    """Map `text` through a small literal table held in the expression itself."""
    m = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return m[text]


def normalize_country_expr(raw: Column, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> Column:
    """Alias to code; other two-letter text upper-cased; anything else NULL."""
    key = F.upper(clean_text(raw))
    return F.coalesce(_lookup(key, aliases), F.when(key.rlike("^[A-Z]{2}$"), key))


def normalize_country(staged_feed: DataFrame, raw_feed_country: str = "country_raw") -> DataFrame:
    """(customer_no, country_raw, country_code) per feed row."""
    return staged_feed.select(
        "customer_no", F.col(raw_feed_country).alias("country_raw"),
        normalize_country_expr(F.col(raw_feed_country)).alias("country_code"),
    )


def _with_new_ids(new: DataFrame, key: str, id_col: str, existing: DataFrame) -> DataFrame:
    """Give each row of `new` (one per key) an id above every id in `existing`.

    The current maximum is a one-row aggregate joined onto the rank of each
    key, so no value passes through the driver.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top"))
    ranked = rank_keys(new, key, "_rank").join(new, key)
    return ranked.crossJoin(F.broadcast(top)).withColumn(id_col, (F.col("_top") + F.col("_rank")).cast("bigint")).drop(
        "_top", "_rank"
    )


CUSTOMER_COLUMNS = ["customer_id", "customer_no", "first_name", "last_name", "email", "phone", "country_code", "status"]
CUSTOMER_DETAILS = ["first_name", "last_name", "email", "phone", "country_code"]


def customer_changes(staged_feed: DataFrame) -> DataFrame:
    """The feed's customer numbers and details as the master holds them, with loaded_at and row_id.

    A blank number becomes CUST-<row_id>. Email is lower-cased and the country normalised.
    """
    return staged_feed.select(
        F.coalesce("customer_no", F.concat(F.lit("CUST-"), F.col("row_id").cast("string"))).alias("customer_no"),
        "first_name", "last_name", F.lower("email").alias("email"), "phone",
        normalize_country_expr(F.col("country_raw")).alias("country_code"),
        "loaded_at", "row_id",
    )


def _latest_details(order: Column) -> list[Column]:
    """Per detail, the last value in `order` that is not NULL."""
    return [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in CUSTOMER_DETAILS]


def upsert_customers(master: DataFrame, staged_feed: DataFrame) -> DataFrame:
    """Upsert the feed on customer number; per column the latest non-NULL value wins.

    Known customers keep id, status and creation time; new ones get fresh ids
    above the current maximum and are ACTIVE.
    """
    cols = CUSTOMER_DETAILS
    latest = customer_changes(staged_feed).groupBy("customer_no").agg(*_latest_details(F.struct("loaded_at", "row_id")))
    m = master.select(*[F.col(c).alias(f"m_{c}") if c != "customer_no" else F.col(c) for c in CUSTOMER_COLUMNS])
    known = m.join(latest, "customer_no", "left").select(
        "m_customer_id", "customer_no",
        *[F.coalesce(F.col(c), F.col(f"m_{c}")).alias(c) for c in cols],
        "m_status",
    ).withColumnsRenamed({"m_customer_id": "customer_id", "m_status": "status"})
    new = latest.join(master.select("customer_no"), "customer_no", "left_anti")
    added = _with_new_ids(new, "customer_no", "customer_id", master).withColumn("status", F.lit("ACTIVE"))
    return known.select(*CUSTOMER_COLUMNS).unionByName(added.select(*CUSTOMER_COLUMNS))


def customer_history(master: DataFrame, staged_feed: DataFrame) -> DataFrame:
    """Every version of each customer's details with the time span in which it was valid.

    The master's row is a customer's first version and has no start. Feed rows are applied in the order of their
    loading time; a NULL leaves the earlier value, and rows with the same time are one change. A change starts a new version only if
    a detail differs afterwards. The current version equals the customer's row after `upsert_customers`.

    Deliveries of one moment are merged before the windows, which read a customer's changes in time order and spill
    to disk if there are many.
    """
    changes = customer_changes(staged_feed).groupBy("customer_no", F.col("loaded_at").alias("valid_from")).agg(
        *_latest_details(F.col("row_id"))
    )
    known = master.select(
        "customer_no", F.lit(None).cast("timestamp_ntz").alias("valid_from"), *CUSTOMER_DETAILS, F.lit(True).alias("_master")
    )
    rows = known.unionByName(
        changes.withColumn("valid_from", F.col("valid_from").cast("timestamp_ntz")).withColumn("_master", F.lit(False))
    )
    in_time = Window.partitionBy("customer_no").orderBy(F.col("_master").desc(), F.col("valid_from").asc_nulls_first())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = rows.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in CUSTOMER_DETAILS})
    details = F.struct(*CUSTOMER_DETAILS)
    before = F.lag(details).over(in_time)
    versions = state.withColumn("_new", before.isNull() | ~details.eqNullSafe(before)).where("_new")
    return versions.select(
        "customer_no", F.row_number().over(in_time).alias("version_no"), *CUSTOMER_DETAILS, "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.lead("customer_no").over(in_time).isNull().alias("is_current"),
    )


def country_code_by_name_or_code(raw: Column, countries: Mapping[str, str] = COUNTRIES) -> Column:
    """The code whose code or name equals `raw` ignoring case; else `raw` unchanged."""
    table = {**{c.upper(): c for c in countries}, **{n.upper(): c for c, n in countries.items()}}
    return F.coalesce(_lookup(F.upper(raw), table), raw)


def append_new_customers(master: DataFrame, staged_feed: DataFrame) -> DataFrame:
    """Insert-only: the first feed row of each customer number not in the master."""
    feed = staged_feed.where(F.col("customer_no").isNotNull())
    first = feed.groupBy("customer_no").agg(
        F.min_by(F.struct("first_name", "last_name", "email", "phone", "country_raw"), "row_id").alias("r")
    ).select("customer_no", "r.*")
    known = master.select(F.trim("customer_no").alias("customer_no"))
    new = first.join(known, "customer_no", "left_anti").select(
        "customer_no", "first_name", "last_name", "email", "phone",
        country_code_by_name_or_code(F.col("country_raw")).alias("country_code"),
    )
    added = _with_new_ids(new, "customer_no", "customer_id", master).withColumn("status", F.lit("ACTIVE"))
    return master.select(*CUSTOMER_COLUMNS).unionByName(added.select(*CUSTOMER_COLUMNS))


def extend_names(staged_feed: DataFrame, name_col: str, id_col: str, existing: Sequence[str] = (),
                 base: int = NEW_ID_BASE) -> DataFrame:
    """Distinct non-NULL names not yet known, numbered base + rank in code-point order."""
    names = staged_feed.select(F.col(name_col)).where(F.col(name_col).isNotNull()).distinct()
    if existing:
        names = names.where(~F.col(name_col).isin(*existing))
    return rank_keys(names, name_col, id_col, base=base).select(id_col, name_col)


def extend_categories(staged_feed: DataFrame, existing: Sequence[str] = ()) -> DataFrame:
    """New product categories with NULL parent and margin."""
    return extend_names(staged_feed, "category_name", "category_id", existing).select(
        "category_id", "category_name", F.lit(None).cast("bigint").alias("parent_category_id"),
        F.lit(None).cast("decimal(6,3)").alias("default_margin_pct"),
    )


def extend_suppliers(staged_feed: DataFrame, existing: Sequence[str] = (), lead_time_days: int = 7) -> DataFrame:
    """New active suppliers with the default lead time."""
    return extend_names(staged_feed, "supplier_name", "supplier_id", existing).select(
        "supplier_id", "supplier_name", F.lit(True).alias("is_active"),
        F.lit(lead_time_days).cast("int").alias("lead_time_days"), F.lit(None).cast("string").alias("country_code"),
    )


PRODUCT_COLUMNS = ["product_id", "sku", "product_name", "unit_cost", "list_price", "status"]


def upsert_products(master: DataFrame, staged_feed: DataFrame) -> DataFrame:
    """Upsert on SKU: per column the feed maximum; the name always overwrites.

    Cost and price change only where the feed has a value; category,
    supplier, weight and status stay, so a discontinued product stays so.
    New SKUs get fresh ids and are ACTIVE.
    """
    feed = staged_feed.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.max("product_name").alias("f_name"), F.max("unit_cost").alias("f_cost"), F.max("list_price").alias("f_price"),
    )
    known = master.join(feed, "sku", "left").select(
        "product_id", "sku",
        F.coalesce("f_name", "product_name").alias("product_name"),
        F.coalesce("f_cost", "unit_cost").cast(MONEY).alias("unit_cost"),
        F.coalesce("f_price", "list_price").cast(MONEY).alias("list_price"),
        "status",
    )
    new = feed.join(master.select("sku"), "sku", "left_anti")
    added = _with_new_ids(new, "sku", "product_id", master).select(
        "product_id", "sku", F.col("f_name").alias("product_name"), F.col("f_cost").cast(MONEY).alias("unit_cost"),
        F.col("f_price").cast(MONEY).alias("list_price"), F.lit("ACTIVE").alias("status"),
    )
    return known.select(*PRODUCT_COLUMNS).unionByName(added)


def append_new_products(master: DataFrame, staged_feed: DataFrame) -> DataFrame:
    """Insert-only: new SKUs from their first feed row (lowest row_id); new rows only."""
    feed = staged_feed.where(F.col("sku").isNotNull())
    first = feed.groupBy("sku").agg(
        F.min_by(F.struct("product_name", "category_name", "supplier_name", "unit_cost", "list_price"), "row_id").alias("r")
    ).select("sku", "r.*")
    new = first.join(master.select("sku"), "sku", "left_anti")
    return _with_new_ids(new, "sku", "product_id", master).select(
        "product_id", "sku", "product_name", "category_name", "supplier_name",
        F.col("unit_cost").cast(MONEY).alias("unit_cost"), F.col("list_price").cast(MONEY).alias("list_price"),
        F.lit("ACTIVE").alias("status"),
    )


def find_duplicate_customers(customers: DataFrame, match_missing_phone: bool = False) -> DataFrame:
    """(source_id, target_id) pairs of active customers sharing a normalised email or surname and phone.

    The target is the lowest id sharing the key. Group minima come from an
    aggregate joined back on the key, not a window, so one very common key
    is combined map-side rather than gathered into one task.
    """
    active = customers.where(F.col("status") == "ACTIVE")
    email = F.lower(F.trim("email"))
    surname = F.lower(F.trim("last_name"))
    digits = F.regexp_replace(F.coalesce("phone", F.lit("")), "[^0-9]", "")
    by_email = active.select("customer_id", email.alias("k")).where(F.col("k").isNotNull() & (F.col("k") != ""))
    name_ok = surname.isNotNull() & (surname != "")
    phone_ok = F.lit(True) if match_missing_phone else (digits != "")
    by_name = active.where(name_ok & phone_ok).select(
        "customer_id", F.concat_ws("|", surname, digits).alias("k")
    )
    out = None
    for keyed, tag in ((by_email, "e"), (by_name, "n")):
        k = keyed.withColumn("k", F.concat(F.lit(tag + ":"), "k"))
        lows = k.groupBy("k").agg(F.min("customer_id").alias("target_id"), F.count(F.lit(1)).alias("_n"))
        pairs = k.join(lows.where(F.col("_n") > 1), "k").where(F.col("customer_id") != F.col("target_id")).select(
            F.col("customer_id").alias("source_id"), "target_id"
        )
        out = pairs if out is None else out.unionByName(pairs)
    return out.distinct()


def resolve_survivors(pairs: DataFrame) -> DataFrame:
    """Merge map from candidate pairs: each source to its lowest candidate not itself merged.

    Sources are decided in ascending id. A candidate that is never a source
    is always available; one that is a source is available only if it
    survived. Each round decides every source whose candidates are settled,
    which always includes the lowest undecided source, so the loop ends; the
    decided table is checkpointed each round so the lineage stays short.
    This is not a transitive closure: with 3->2->1, 2 goes to 1 and 3 stays.
    """
    cands = pairs.select("source_id", "target_id").distinct()
    sources = cands.select(F.col("source_id").alias("id")).distinct()
    decided = cands.sparkSession.createDataFrame([], "id bigint, merged boolean, target_id bigint")
    while True:
        status = decided.select(F.col("id").alias("target_id"), F.col("merged").alias("t_merged"))
        is_source = sources.select(F.col("id").alias("target_id"), F.lit(True).alias("t_is_source"))
        open_ = cands.join(decided.select(F.col("id").alias("source_id")), "source_id", "left_anti")
        j = open_.join(status, "target_id", "left").join(is_source, "target_id", "left")
        # state of each candidate: 0 available, 1 merged away, 2 not yet known
        state = (
            F.when(F.col("t_is_source").isNull(), F.lit(0))
            .when(F.col("t_merged").isNull(), F.lit(2))
            .when(F.col("t_merged"), F.lit(1))
            .otherwise(F.lit(0))
        )
        per = j.groupBy("source_id").agg(
            F.sort_array(F.collect_list(F.struct(F.col("target_id"), state.alias("s")))).alias("c")
        )
        first_open = F.filter("c", lambda x: x["s"] != 1)
        head = F.try_element_at(first_open, F.lit(1))
        step = per.select(
            F.col("source_id").alias("id"),
            F.when(F.size(first_open) == 0, F.lit(False)).when(head["s"] == 0, F.lit(True)).alias("merged"),
            F.when(head["s"] == 0, head["target_id"]).alias("target_id"),
        ).where(F.col("merged").isNotNull())
        if step.isEmpty():
            break
        decided = materialize(decided.unionByName(step))
    return decided.where(F.col("merged")).select(F.col("id").alias("source_id"), "target_id")


class Merged(NamedTuple):
    customers: DataFrame
    orders: DataFrame
    addresses: DataFrame
    points: DataFrame
    rejects: DataFrame


def merge_customers(
    merge_map: DataFrame, customers: DataFrame, orders: DataFrame, addresses: DataFrame, points: DataFrame
) -> Merged:
    """Apply a merge map: sources become MERGED; their orders, addresses and loyalty points move to the target.

    A moved address is no longer a default one. Balances and tiers follow from
    the moved points. Self-merges and merges into a customer that is not
    ACTIVE are rejected and change nothing.
    """
    tgt = customers.select(F.col("customer_id").alias("target_id"), F.col("status").alias("t_status"))
    checked = merge_map.join(tgt, "target_id", "left")
    reason = F.when(F.col("source_id") == F.col("target_id"), F.lit("self merge")).when(
        F.coalesce(F.col("t_status"), F.lit("")) != "ACTIVE", F.lit("target not active")
    )
    checked = checked.withColumn("reason", reason)
    ok = checked.where(F.col("reason").isNull()).select(
        F.col("source_id").alias("customer_id"), F.col("target_id").alias("merged_into")
    )
    rejects = checked.where(F.col("reason").isNotNull()).select("source_id", "target_id", "reason")
    new_customers = customers.join(ok, "customer_id", "left").withColumn(
        "status", F.when(F.col("merged_into").isNotNull(), F.lit("MERGED")).otherwise(F.col("status"))
    )

    def moved(owned: DataFrame) -> DataFrame:
        return owned.join(ok, "customer_id", "left").withColumn("customer_id", F.coalesce("merged_into", "customer_id"))

    new_addresses = moved(addresses).withColumn("is_default", F.col("is_default") & F.col("merged_into").isNull())
    return Merged(
        new_customers, moved(orders).drop("merged_into"), new_addresses.drop("merged_into"),
        moved(points).drop("merged_into"), rejects,
    )
