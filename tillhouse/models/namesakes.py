"""Detect client records shared by several people and attribute sales to each person.

A person is assumed to have the same product preferences in every store. A record is therefore
split when its purchases at one store are much better explained by a separate preference
distribution than by the one observed at its main store. Only products offered by both stores are
compared, since clients substitute when their favourite is unavailable. A long gap between visits
ends a session (the `spell` column), and sessions at one store are compared just as stores are.

People who share a name and use a store concurrently appear as two routines: the record's most
frequent product is bought on certain weekdays, or from certain representatives, but not on other
visits. Such a session is split in two before the comparison. People who also share the store,
period, weekdays and representatives are indistinguishable from one person with varied preferences.

Preferences are Dirichlet-multinomial distributions centred on the chain-wide product mix. They are
estimated from one row per client, store and session, holding at most one count per product.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import exclude_walk_ins
from tillhouse.operators.grouping import mode_per_key
from tillhouse.operators.joins import lookup_join, materialize_and_broadcast_if_small
from tillhouse.reports.purchases import CLIENT_STORE_KEY, VISIT_KEY, with_catalog_prices
from tillhouse.schema import WALK_IN_CLIENT
from tillhouse.sources.folders import checkpointed, temporary_table
from tillhouse.sources.tables import Tables

# Weight of the chain-wide product mix in a person's preferences, as a purchase pseudo-count.
_PRIOR_PURCHASES = 10.0
_MAX_GAP_DAYS = 90
_SPELL_KEY = [*CLIENT_STORE_KEY, "spell"]


def disambiguate_clients(tables: Tables, min_evidence: float = 5.0) -> DataFrame:
    """Assign each sale a `person_no` identifying the buyer within its client record.

    Split records have `n_people` greater than 1. Their sales also have `evidence`, the log Bayes
    factor in favour of a second person, which must exceed `min_evidence`, and `confidence`, the
    probability that the sale's session belongs to the assigned person. Walk-in sales are flagged
    `anonymous` and keep a single `person_no`, since their buyers cannot be distinguished.
    """
    sales = checkpointed(
        lookup_join(tables.sales, _sessionize_visits(tables.sales), VISIT_KEY)
    )
    routines = _detect_secondary_routines(
        exclude_walk_ins(sales, tables.clients), min_evidence
    )
    sales = _split_spells_by_routine(
        sales, materialize_and_broadcast_if_small(routines)
    )
    priced_sales = with_catalog_prices(
        exclude_walk_ins(sales, tables.clients), tables.products
    )
    with temporary_table(
        _build_product_priors(priced_sales, tables.products)
    ) as store_priors:
        assignments = materialize_and_broadcast_if_small(
            _assign_stores_to_people(
                _build_purchase_profiles(priced_sales, min_evidence),
                store_priors,
                min_evidence,
            )
        )
    sales_with_clients = lookup_join(sales, tables.clients, ["client_id"], "left")
    attributed_sales = lookup_join(
        sales_with_clients, assignments, _SPELL_KEY, "left"
    ).fillna(1, ["person_no", "n_people"])
    is_anonymous = F.col("client_name").eqNullSafe(WALK_IN_CLIENT).alias("anonymous")
    columns = ["transaction_id", "client_id", "client_name", *assignments.columns[1:]]
    return attributed_sales.select(*columns, is_anonymous)


def _sessionize_visits(sales: DataFrame) -> DataFrame:
    """Assign visits a zero-based session number (`spell`). Windows hold at most one row per day."""
    visit_window = Window.partitionBy(CLIENT_STORE_KEY).orderBy("transaction_date")
    gap_days = F.datediff(
        "transaction_date", F.lag("transaction_date").over(visit_window)
    )
    visits = (
        sales.select(VISIT_KEY)
        .distinct()
        .withColumn("returns", gap_days > _MAX_GAP_DAYS)
    )
    return visits.select(
        *VISIT_KEY, F.count_if("returns").over(visit_window).alias("spell")
    )


def _visit_features() -> Column:
    """Return the features that may distinguish people at one store: weekday and representative."""
    return F.array(F.dayofweek("transaction_date"), "sales_repr_id")


def _detect_secondary_routines(sales: DataFrame, min_evidence: float) -> DataFrame:
    """Find sessions with a secondary `routine`, identified by a feature (`cue`) and its `values`.

    These are the values with a below-average purchase rate for the session's most frequent
    product. The Bayes factor of two rates versus one is divided by the number of possible splits
    of the values, to correct for selecting the best split.
    """
    visit_key = [*_SPELL_KEY, "transaction_date", "sales_repr_id"]
    purchases = sales.select(*visit_key, "product_id").distinct()
    # Each purchase can at most double the Bayes factor, so skip sessions too short to be split.
    top_products = mode_per_key(purchases, _SPELL_KEY, "product_id").filter(
        (F.col("n_rows") * math.log(2) > min_evidence)
        & (F.col("n_votes") < F.col("n_rows"))
    )
    visits = (
        lookup_join(
            purchases,
            top_products.select(*_SPELL_KEY, F.col("product_id").alias("usual")),
            _SPELL_KEY,
        )
        .groupBy(visit_key)
        .agg(F.bool_or(F.col("product_id") == F.col("usual")).alias("as_usual"))
    )
    feature_counts = (
        visits.select(
            *_SPELL_KEY,
            "as_usual",
            F.posexplode(_visit_features()).alias("cue", "value"),
        )
        .groupBy(*_SPELL_KEY, "cue", "value")
        .agg(F.count("*").alias("n"), F.count_if("as_usual").alias("n_usual"))
    )

    def log_marginal(condition: Column) -> Column:
        n, hits = (
            F.sum(F.when(condition, F.col(name)).otherwise(0))
            for name in ("n", "n_usual")
        )
        return _log_gamma(hits + 1) + _log_gamma(n - hits + 1) - _log_gamma(n + 2)

    feature_window = Window.partitionBy(*_SPELL_KEY, "cue")
    is_secondary = F.col("second")
    overall_rate = F.sum("n_usual").over(feature_window) / F.sum("n").over(
        feature_window
    )
    log_bayes_factor = (
        log_marginal(is_secondary)
        + log_marginal(~is_secondary)
        - log_marginal(F.lit(True))
        - log_marginal(F.lit(False))
    )
    evidence = (log_bayes_factor - (F.count("*") - 1) * math.log(2)).alias("evidence")
    return (
        feature_counts.withColumn(
            "second", F.col("n_usual") / F.col("n") < overall_rate
        )
        .groupBy(*_SPELL_KEY, "cue")
        .agg(
            evidence,
            F.collect_list(F.when(is_secondary, F.col("value"))).alias("values"),
        )
        .filter(F.col("evidence") > min_evidence)
        .groupBy(_SPELL_KEY)
        .agg(F.max(F.struct("evidence", "cue", "values")).alias("routine"))
    )


def _split_spells_by_routine(sales: DataFrame, routines: DataFrame) -> DataFrame:
    """Renumber `spell` so that visits in a secondary routine form a separate session."""
    is_secondary = F.array_contains(
        "routine.values", F.get(_visit_features(), "routine.cue")
    ).eqNullSafe(True)
    session_id = 2 * F.col("spell") + is_secondary.cast("int")
    return (
        lookup_join(sales, routines, _SPELL_KEY, "left")
        .withColumn("spell", session_id)
        .drop("routine")
    )


def _build_product_priors(priced_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build a map per store from each product it offers to that product's prior weight."""
    product_counts = checkpointed(
        priced_sales.groupBy("product_name").agg(F.count("*").alias("n"))
    )
    prior = _PRIOR_PURCHASES * F.col("n") / product_counts.agg(F.sum("n")).scalar()
    store_products = products.join(
        product_counts.withColumn("prior", prior), "product_name"
    )
    prior_map = F.map_from_entries(F.collect_set(F.struct("product_name", "prior")))
    return store_products.groupBy("store_id").agg(prior_map.alias("menu"))


def _build_purchase_profiles(priced_sales: DataFrame, min_evidence: float) -> DataFrame:
    """Build a map per session from each product to its number of distinct purchase dates.

    Each purchase outside the client's largest session adds a bounded amount of evidence, so
    clients with too few such purchases can never be split and are filtered out.
    """
    purchase_days = priced_sales.groupBy(*_SPELL_KEY, "product_name").agg(
        F.count_distinct("transaction_date").alias("n")
    )
    client_window = Window.partitionBy("client_id")
    max_session_size = F.max("n_bought").over(client_window)
    max_evidence = (F.sum("n").over(client_window) - max_session_size) * F.log1p(
        max_session_size / _PRIOR_PURCHASES
    )
    return (
        purchase_days.repartition("client_id")
        .withColumn("n_bought", F.sum("n").over(Window.partitionBy(_SPELL_KEY)))
        .withColumn("most_evidence", max_evidence)
        .filter(F.col("most_evidence") > min_evidence)
        .groupBy(*_SPELL_KEY, "n_bought")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("product_name", "n"))).alias(
                "bought"
            )
        )
    )


def _assign_stores_to_people(
    profiles: DataFrame, store_priors: DataFrame, min_evidence: float
) -> DataFrame:
    """Add people until every store session matches one; keep only clients with several people."""
    is_unmatched = F.forall("misfits", lambda log_bf: log_bf > min_evidence)
    min_log_bf = F.array_min("misfits")
    profiles = profiles.withColumn("misfits", F.array().cast("array<double>"))
    profiles = _add_person(profiles, store_priors, is_unmatched)
    profiles = profiles.withColumn(
        "evidence", F.max(min_log_bf).over(Window.partitionBy("client_id"))
    )
    profiles = checkpointed(profiles.filter(F.col("evidence") > min_evidence))
    while not profiles.filter(is_unmatched).isEmpty():
        profiles = checkpointed(_add_person(profiles, store_priors, is_unmatched))

    normalizer = F.aggregate(
        "misfits", F.lit(0.0), lambda acc, log_bf: acc + F.exp(min_log_bf - log_bf)
    )
    return profiles.select(
        *_SPELL_KEY,
        F.array_position("misfits", min_log_bf).cast("int").alias("person_no"),
        F.size("misfits").alias("n_people"),
        "evidence",
        (1 / normalizer).alias("confidence"),
    )


def _add_person(
    profiles: DataFrame, store_priors: DataFrame, is_unmatched: Column
) -> DataFrame:
    """Seed a new person from each client's largest unmatched session, if there is one.

    Each of the client's sessions gets another entry in `misfits`: the log Bayes factor of a
    separate preference distribution versus the new person's. The seed session always matches.
    """
    sort_key = F.when(is_unmatched, F.struct("n_bought", "store_id", "spell"))
    session = F.struct("store_id", "spell", "bought")
    seed_session = F.max_by(session, sort_key).over(Window.partitionBy("client_id"))

    def is_offered_by_both(product_name: Column, _: Column) -> Column:
        return (
            F.col("menu")[product_name].isNotNull()
            & F.col("home_menu")[product_name].isNotNull()
        )

    is_not_seed = F.struct("store_id", "spell") != F.struct(
        "home.store_id", "home.spell"
    )
    session_pairs = (
        profiles.withColumn("home", seed_session)
        .withColumn("home_id", F.col("home.store_id"))
        .join(store_priors, "store_id", "left")
        .join(store_priors.toDF("home_id", "home_menu"), "home_id", "left")
        .withColumn(
            "here", F.when(is_not_seed, F.map_filter("bought", is_offered_by_both))
        )
        .withColumn(
            "there",
            F.when(is_not_seed, F.map_filter("home.bought", is_offered_by_both)),
        )
    )

    def get_prior_and_counts(entry: Column) -> Column:
        seed_count = F.coalesce(F.col("there")[entry.key], F.lit(0))
        return F.array(F.col("menu")[entry.key], seed_count, entry.value)

    product_stats = F.transform(F.map_entries("here"), get_prior_and_counts)
    pair_totals = session_pairs.withColumns(
        {
            "gaps": _array_sum(
                F.transform(
                    product_stats,
                    lambda stats: _log_bayes_factor_term(stats[0], stats[1], stats[2]),
                )
            ),
            "n_here": _array_sum(F.map_values("here")),
            "n_there": _array_sum(F.map_values("there")),
        }
    )
    normalization_term = _log_bayes_factor_term(
        F.lit(_PRIOR_PURCHASES), F.col("n_there"), F.col("n_here")
    )
    extended_log_bfs = F.array_append(
        "misfits", F.coalesce(F.col("gaps") - normalization_term, F.lit(0.0))
    )
    log_bfs = F.when(F.isnull("home"), F.col("misfits")).otherwise(extended_log_bfs)
    return pair_totals.withColumn("misfits", log_bfs).select(*profiles.columns)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _log_bayes_factor_term(prior: Column, n_observed: Column, n: Column) -> Column:
    """Compute one log Bayes factor term for `n` draws: prior alone vs. after `n_observed` draws."""
    prior_term = _log_gamma(prior + n) - _log_gamma(prior)
    return prior_term - (
        _log_gamma(prior + n_observed + n) - _log_gamma(prior + n_observed)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma up to a constant with Stirling's series at x + 2; accurate to 0.001."""
    z = x + 2
    return (z - 0.5) * F.log(z) - z + 1 / (12 * z) - F.log(x * (x + 1))
