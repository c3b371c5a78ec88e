"""Graph analysis of payers linked by shared cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from paytally.functions.extra import with_known_card
from paytally.functions.measures import has_status
from paytally.operators import joins
from paytally.operators.frames import union_by_name
from paytally.operators.graph import BipartiteGraph, connected_components, with_degree
from paytally.rules import INVOICE_SUCCESS
from paytally.session import materialize

# Truncate lineage at these intervals to keep query plans small and recovery fast.
_HOPS_PER_CHECKPOINT = 32
_ITERATIONS_PER_CHECKPOINT = 3


def build_payer_card_links(invoices: DataFrame) -> DataFrame:
    """Return the distinct ``(payer_id, pan)`` pairs in which neither value is null or empty."""
    valid_invoices = with_known_card(invoices.where(col("payer_id") != ""))
    return materialize(valid_invoices.select("payer_id", "pan").distinct())


def find_payer_components(links: DataFrame) -> DataFrame:
    """Assign each payer to a connected component, identified by its minimum payer id."""
    # Link a card's payers to its minimum payer id to connect them without generating every pair.
    card_stats = links.groupBy("pan").agg(
        F.min("payer_id").alias("owner"), count("*").alias("users")
    )
    owner_links = materialize(
        joins.attach(links, card_stats, "pan", "users").select("payer_id", "owner")
    )
    edges = owner_links.where("payer_id <> owner").toDF("high", "low").distinct()
    members = (
        owner_links.groupBy("payer_id")
        .agg(expr("count_if(payer_id = owner) AS cards"))
        .join(connected_components(edges).toDF("payer_id", "least"), "payer_id", "left")
        .selectExpr("payer_id", "coalesce(least, payer_id) AS group_id", "cards")
    )
    component_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_payers"), F.sum("cards").alias("group_cards")
    )
    return joins.attach(members, component_sizes, "group_id", "group_payers").drop(
        "cards"
    )


def reach(links: DataFrame, listed_payers: DataFrame) -> DataFrame:
    """Return payers reachable from ``listed_payers``, with hop count and nearest listed payer.

    Runs a multi-source breadth-first search until the frontier is empty.
    """
    shared_links = with_degree(links, "pan").where("pan_degree > 1")
    graph = BipartiteGraph(
        materialize(with_degree(materialize(shared_links), "payer_id"))
    )

    def select_seed_payers(df: DataFrame, *columns: str) -> DataFrame:
        payers = df.select(*columns).distinct()
        seeds = payers.join(
            listed_payers.select("payer_id").distinct(), "payer_id", "left_semi"
        )
        return seeds.withColumn("nearest_listed", col("payer_id"))

    nearest_agg = F.min("nearest_listed").alias("nearest_listed")
    levels = [select_seed_payers(links, "payer_id").withColumn("hops", lit(0))]
    previous_frontier = frontier = materialize(
        select_seed_payers(graph.links, "payer_id", "payer_id_degree")
    )
    hops = 0
    while outgoing_edge_count := frontier.agg(F.sum("payer_id_degree")).first()[0]:
        should_broadcast = outgoing_edge_count <= joins.BROADCAST_ROWS
        cards = graph.send(
            frontier, "payer_id", "pan", nearest_agg, few=should_broadcast
        )
        neighbours = graph.send(
            cards, "pan", "payer_id", nearest_agg, few=should_broadcast
        )
        # The graph is undirected, so any visited neighbour must be in one of the last two levels.
        visited = frontier.unionByName(previous_frontier).select("payer_id")
        previous_frontier = frontier
        frontier = materialize(neighbours.join(visited, "payer_id", "left_anti"))
        hops += 1
        levels.append(frontier.withColumn("hops", lit(hops)))
        if len(levels) > _HOPS_PER_CHECKPOINT:
            levels = [materialize(union_by_name(levels))]
    graph.close()
    return union_by_name(levels).select("payer_id", "hops", "nearest_listed")


def propagate_risk(
    invoices: DataFrame, links: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Return each linked payer's reject share and a risk score propagated through shared cards.

    In each iteration, a card's score is the mean score of its payers. A payer's score then becomes
    half their own reject share plus half the mean score of their cards.
    """
    links_with_degree = materialize(with_degree(links, "pan"))
    payer_stats = materialize(_compute_linked_payer_stats(invoices, links_with_degree))
    shared_card_payers = payer_stats.where("shared > 0")
    graph = _build_shared_card_graph(links_with_degree, shared_card_payers)

    card_score_agg = expr("avg(score) AS score")
    payer_score_agg = expr(
        "(max(reject_share) + sum(cards * score) / sum(cards)) / 2 AS score"
    )
    payer_scores = shared_card_payers.selectExpr(
        "payer_id", "payer_id_degree", "reject_share AS score"
    )
    for iteration in range(num_iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            payer_scores = materialize(payer_scores)
        card_scores = graph.send(payer_scores, "payer_id", "pan", card_score_agg)
        payer_scores = graph.send(card_scores, "pan", "payer_id", payer_score_agg)
    payer_scores = materialize(payer_scores)
    graph.close()
    # Payers with no shared cards skip propagation because their score equals their reject share.
    return payer_stats.join(payer_scores, "payer_id", "left").selectExpr(
        "payer_id", "reject_share", "coalesce(score, reject_share) AS risk_score"
    )


def _compute_linked_payer_stats(
    invoices: DataFrame, links_with_degree: DataFrame
) -> DataFrame:
    """Return each linked payer's ``reject_share`` and ``shared`` and ``private`` card counts."""
    rejected_count = count_if(~has_status(INVOICE_SUCCESS))
    reject_shares = invoices.groupBy("payer_id").agg(
        (rejected_count / count("*")).alias("reject_share")
    )
    return (
        links_with_degree.groupBy("payer_id")
        .agg(
            expr("count_if(pan_degree > 1) AS shared"),
            expr("count_if(pan_degree = 1) AS private"),
        )
        .withColumn("payer_id_degree", expr("shared + least(private, 1)"))
        .join(reject_shares, "payer_id")
    )


def _build_shared_card_graph(
    links_with_degree: DataFrame, shared_card_payers: DataFrame
) -> BipartiteGraph:
    """Build the graph of payers who share a card, with edges weighted by card count (``cards``).

    A payer's private cards all have that payer's score, so they are collapsed into one node. Node
    ids are prefixed to prevent collisions between private and shared card nodes.
    """
    payer_cols = ("payer_id", "payer_id_degree", "reject_share")
    shared_links = joins.attach(
        links_with_degree.where("pan_degree > 1"),
        shared_card_payers.select(*payer_cols),
        "payer_id",
        "payer_id_degree",
    ).selectExpr(*payer_cols, "concat('s', pan) AS pan", "pan_degree", "1L AS cards")
    private_links = shared_card_payers.where("private > 0").selectExpr(
        *payer_cols,
        "concat('p', payer_id) AS pan",
        "1L AS pan_degree",
        "private AS cards",
    )
    return BipartiteGraph(materialize(shared_links.unionByName(private_links)))
