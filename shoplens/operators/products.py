"""What users look at together, and what they find by searching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import MONEY_TYPE, ratio
from shoplens.functions.sqltext import rate_sql
from shoplens.operators.sessions import SessionBuild
from shoplens.sources.tables import distinct_orders

PRODUCT_PAGE = "/product/"
SEARCH_PAGE = "/search?q="
#: Products of one user that are paired in one row; a user with more is split.
BLOCK = 200


def also_viewed_products(events: DataFrame, top: int = 10, block: int = BLOCK) -> DataFrame:
    """For each product page, the ``top`` other products that most of its viewers also viewed.

    Pairs are formed per user from the set of products viewed. The products of a
    user with more than ``block`` are dealt into blocks, and each two blocks are
    paired in a row of their own, so a user who viewed everything is spread over
    many tasks. Spark adds up equal pairs before the shuffle.
    """
    seen = events.where((F.col("event_name") == "view_product") & F.col("page").startswith(PRODUCT_PAGE))
    seen = seen.where(F.col("user_id").isNotNull()).select("user_id", "page").distinct()
    many = seen.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    dealt = seen.join(many, "user_id", "left").select(
        "user_id", "page", F.pmod(F.xxhash64("page"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    )
    sets = dealt.groupBy("user_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_set(F.struct("page", "own")).alias("pages")
    )
    later = F.filter("pages", lambda p: (p["page"] > F.col("a.page")) & ((F.col("low") == F.col("high")) | (p["own"] != F.col("a.own"))))
    pairs = sets.select("low", "high", "pages", F.explode("pages").alias("a")).select("a.page", F.explode(later).alias("b"))
    shared = pairs.groupBy("page", F.col("b.page").alias("also_viewed")).agg(F.count(F.lit(1)).alias("shared_viewers"))
    both = shared.unionByName(shared.select(F.col("also_viewed").alias("page"), F.col("page").alias("also_viewed"), "shared_viewers"))

    order = Window.partitionBy("page").orderBy(F.desc("shared_viewers"), "also_viewed")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    viewers = seen.groupBy("page").agg(F.count(F.lit(1)).alias("viewers"))
    return best.join(viewers, "page").select(
        "page", "also_viewed", "rank", "shared_viewers", ratio("shared_viewers", "viewers").alias("share")
    )


def revenue_by_product(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product page: viewers, and the buyers, orders and revenue of orders whose buyer viewed it last.

    Orders without an earlier product view are credited to the page NULL. Views
    and orders of one user and instant are one row each before they are put in
    order, so an account has at most as many rows as there are instants.
    """
    views = events.where((F.col("event_name") == "view_product") & F.col("page").startswith(PRODUCT_PAGE) & F.col("user_id").isNotNull())
    looks = views.groupBy("user_id", "ts").agg(F.max(F.struct("event_id", "page")).alias("view"))
    amount = F.coalesce("amount", F.lit(0)).cast(MONEY_TYPE)
    buys = distinct_orders(orders).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("orders"), F.sum(amount).alias("revenue"))
    # The default frame of an ordered window includes views at the order's own time.
    latest = F.last("view.page", ignorenulls=True).over(Window.partitionBy("user_id").orderBy("ts"))
    credited = looks.unionByName(buys, allowMissingColumns=True).withColumn("page", latest).where("orders IS NOT NULL")

    viewed = views.select("user_id", "page", F.lit(1).alias("viewed")).distinct()
    per_user = viewed.unionByName(credited.select("user_id", "page", "orders", "revenue"), allowMissingColumns=True)
    per_user = per_user.groupBy("page", "user_id").agg(F.max("viewed").alias("viewed"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return per_user.groupBy("page").agg(
        F.count("viewed").alias("viewers"),
        F.count("orders").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    ).withColumn("buyer_rate", ratio("buyers", F.when(F.col("page").isNotNull(), F.col("viewers"))))


def search_term(page) -> F.Column:
    """The searched text of a search page: '+' is a space, case and extra spaces don't matter."""
    text = F.substring_index(F.substr(page, F.lit(len(SEARCH_PAGE) + 1)), "&", 1)
    return F.trim(F.regexp_replace(F.lower(F.translate(text, "+", " ")), " +", " "))


def search_term_performance(events: DataFrame) -> DataFrame:
    """Per search term: searches, users, and searches with a later product view or purchase in the session.

    A search is followed by a view exactly when the session's last view comes
    after it, so a session needs one row, however long it is.
    """
    build = SessionBuild(events)
    at = F.struct("ts", "event_id")
    steps = build.tagged.where(F.col("event_name").isin("view_product", "purchase"))
    last = build.with_session_ids(steps).groupBy("user_id", "session_id").agg(
        F.max(F.when(F.col("event_name") == "view_product", at)).alias("last_view"),
        F.max(F.when(F.col("event_name") == "purchase", at)).alias("last_purchase"),
    )
    searches = build.tagged.where(F.col("page").startswith(SEARCH_PAGE)).withColumn("term", search_term(F.col("page")))
    found = build.with_session_ids(searches.where("term <> ''")).join(last, ["user_id", "session_id"], "left")
    per_user = found.groupBy("term", "user_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("last_view") > at).alias("viewed"),
        F.count_if(F.col("last_purchase") > at).alias("purchased"),
    )
    totals = per_user.groupBy("term").agg(
        F.sum("searches").alias("searches"),
        F.count(F.lit(1)).alias("users"),
        F.sum("viewed").alias("searches_viewed"),
        F.sum("purchased").alias("searches_purchased"),
    )
    return totals.select(
        "*", ratio("searches_viewed", "searches").alias("view_rate"), ratio("searches_purchased", "searches").alias("purchase_rate")
    )


ALSO_VIEWED_PRODUCTS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, page FROM app_events
           WHERE event_name = 'view_product' AND page LIKE '/product/%' AND user_id IS NOT NULL),
p AS (SELECT a.page, b.page AS also_viewed, COUNT(*) AS shared_viewers
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.page <> b.page GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY page ORDER BY shared_viewers DESC, also_viewed) AS rank FROM p),
n AS (SELECT page, COUNT(*) AS viewers FROM v GROUP BY 1)
SELECT r.page, also_viewed, CAST(rank AS INTEGER) AS rank, shared_viewers, {rate_sql('shared_viewers', 'viewers')} AS share
FROM r JOIN n ON r.page = n.page WHERE rank <= 10
"""


def _search_sql() -> str:
    from shoplens.operators.sessions import SESSIONIZE_SQL

    return f"""
WITH e AS ({SESSIONIZE_SQL}),
f AS (SELECT *, trim(regexp_replace(lower(replace(split_part(substr(page, 11), '&', 1), '+', ' ')), ' +', ' ', 'g')) AS term,
             COUNT(*) FILTER (WHERE event_name = 'view_product') OVER w AS views,
             COUNT(*) FILTER (WHERE event_name = 'purchase') OVER w AS purchases
      FROM e WINDOW w AS (PARTITION BY user_id, session_id ORDER BY ts, event_id
                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
g AS (SELECT term, COUNT(*) AS searches, COUNT(DISTINCT user_id) AS users,
             COUNT(*) FILTER (WHERE views > 0) AS searches_viewed, COUNT(*) FILTER (WHERE purchases > 0) AS searches_purchased
      FROM f WHERE page LIKE '/search?q=%' AND term <> '' GROUP BY 1)
SELECT *, {rate_sql('searches_viewed', 'searches')} AS view_rate, {rate_sql('searches_purchased', 'searches')} AS purchase_rate FROM g
"""


SEARCH_TERM_PERFORMANCE_SQL = _search_sql()

REVENUE_BY_PRODUCT_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, ts, event_id, page FROM app_events
           WHERE event_name = 'view_product' AND page LIKE '/product/%' AND user_id IS NOT NULL),
o AS (SELECT DISTINCT order_id, user_id, ts, amount FROM app_orders),
c AS (SELECT o.order_id, o.user_id, any_value(amount) AS amount, arg_max(page, (v.ts, event_id)) AS page
      FROM o LEFT JOIN v ON v.user_id = o.user_id AND v.ts <= o.ts GROUP BY 1, 2),
p AS (SELECT page FROM v UNION SELECT page FROM c),
n AS (SELECT page, COUNT(DISTINCT user_id) AS viewers FROM v GROUP BY 1),
b AS (SELECT page, COUNT(DISTINCT user_id) AS buyers, COUNT(*) AS orders, SUM(amount) AS revenue FROM c GROUP BY 1)
SELECT p.page, COALESCE(viewers, 0) AS viewers, COALESCE(buyers, 0) AS buyers, COALESCE(orders, 0) AS orders,
       CAST(COALESCE(revenue, 0) AS DECIMAL(20,2)) AS revenue, {rate_sql("COALESCE(buyers, 0)", "viewers")} AS buyer_rate
FROM p LEFT JOIN n ON n.page = p.page LEFT JOIN b ON b.page IS NOT DISTINCT FROM p.page
"""
