"""Test the payer-card graph reports against brute-force Python reference implementations."""

from collections import defaultdict
from statistics import fmean

import pytest

from paytally.reports import queries
from paytally.reports.sql import INVOICES_WITH_CARD
from tests.support import (
    to_multiset,
    run_duckdb_query,
    extra,
    invoice,
    values,
    write_tables,
)


class ReferenceLinkGraph:
    def __init__(self, folder: str):
        self.cards = defaultdict(set)
        self.payers = defaultdict(set)
        query = f"SELECT payer_id, pan FROM ({INVOICES_WITH_CARD}) WHERE payer_id <> ''"
        for payer, card in run_duckdb_query(folder, query).fetchall():
            self.cards[payer].add(card)
            self.payers[card].add(payer)

    def reach(self, seeds: set[str]) -> dict[str, tuple[int, str]]:
        """Map each reachable payer to (hops, nearest seed), breaking ties by smallest seed ID."""
        visited = frontier = {payer: (0, payer) for payer in seeds}
        while frontier:
            candidates_by_payer = defaultdict(list)
            for payer, (hops, seed) in frontier.items():
                for card in self.cards[payer]:
                    for neighbor in self.payers[card] - visited.keys():
                        candidates_by_payer[neighbor].append((hops + 1, seed))
            frontier = {
                payer: min(candidates)
                for payer, candidates in candidates_by_payer.items()
            }
            visited = visited | frontier
        return visited


def test_connected_components_match_reference(spark, folder):
    graph, expected = ReferenceLinkGraph(folder), {}
    for payer in sorted(graph.cards):
        if payer not in expected:
            component = graph.reach({payer})
            cards = set().union(*[graph.cards[member] for member in component])
            expected |= {
                member: (member, payer, len(component), len(cards))
                for member in component
            }
    assert values(queries.payer_card_components(spark, folder)) == to_multiset(
        *expected.values()
    )


def test_reachability_matches_reference(spark, folder):
    graph = ReferenceLinkGraph(folder)
    listed_payers = {
        payer
        for (payer,) in run_duckdb_query(
            folder, "SELECT payer_id FROM payer_list"
        ).fetchall()
    }
    expected = [
        (payer, *hops_and_seed)
        for payer, hops_and_seed in graph.reach(
            listed_payers & graph.cards.keys()
        ).items()
    ]
    assert values(queries.listed_payer_reach(spark, folder)) == to_multiset(*expected)


def test_reachability_traverses_entire_chain(spark, tmp_path):
    chain = [
        invoice(n, payer_id=f"p{n // 2}", extra=extra(f"c{(n + 1) // 2}"))
        for n in range(24)
    ]
    folder = write_tables(tmp_path, invoice=chain, payer_list=[{"payer_id": "p0"}])
    actual = values(queries.listed_payer_reach(spark, folder))
    assert actual == to_multiset(*[(f"p{hops}", hops, "p0") for hops in range(12)])


def test_risk_propagation_matches_reference(spark, folder):
    graph = ReferenceLinkGraph(folder)
    query = "SELECT payer_id, avg((status_id IS DISTINCT FROM 2)::INT) FROM invoice GROUP BY 1"
    reject_shares = {
        p: share
        for p, share in run_duckdb_query(folder, query).fetchall()
        if p in graph.cards
    }
    scores = reject_shares
    for _ in range(10):
        card_scores = {
            card: fmean(map(scores.get, payers))
            for card, payers in graph.payers.items()
        }
        scores = {
            p: (reject_shares[p] + fmean(map(card_scores.get, cards))) / 2
            for p, cards in graph.cards.items()
        }

    actual = queries.payer_risk_propagation(spark, folder).collect()
    assert len(actual) == len(scores)
    assert {row.payer_id: row.reject_share for row in actual} == pytest.approx(
        reject_shares, abs=1e-12
    )
    assert {row.payer_id: row.risk_score for row in actual} == pytest.approx(
        scores, abs=1e-12
    )
