"""Persons, citation weights and renamed columns against plain computation.  All rows are made up for the tests."""

import random
import re

import numpy as np

from quire import jobs
from quire.operators import citations, column_match, persons


def people(authors):
    """The smallest identity reachable from each, by shared marks."""
    marks = {}
    for a in authors:
        number = (a.orcid or "").rsplit("/", 1)[-1].replace("-", "").replace(" ", "").replace("x", "X")
        name = re.sub(" +", " ", a.name).strip(" ")
        orgs = {re.sub("<[^>]+>", "", o).replace('"', "").strip(" ") for o in a.organizations or [] if o is not None}
        marks[a.author_id] = {(name, o) for o in orgs - {"", "null"}}
        if re.fullmatch("[0-9]{15}[0-9X]", number):
            marks[a.author_id].add(number)
    person, least = {i: i for i in marks}, None
    while least != (least := {m: min(person[i] for i in marks if m in marks[i]) for m in set().union(*marks.values())}):
        person = {i: min([person[i], *(least[m] for m in marks[i])]) for i in marks}
    return person


def test_one_person_behind_several_identities(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["A  B", " A B", "a b", "C D", "Ü"]), rng.choice([None] * 6 + [
        "https://orcid.org/0000-0000-0000-000x", "0000 0000 0000 000X", "0000-0000-0000-0001", "000", "orcid.org/0000000000000002"]),
        rng.choice([None, [], ['"U1"'], ["U1 ", "U2"], ["<b>U3</b>"], ["null", ""], [None], ["U4"]])) for i in range(1, 50)]
    table = spark.createDataFrame(rows, "author_id bigint, name string, orcid string, organizations array<string>")
    want = people(table.collect())
    sizes = {p: list(want.values()).count(p) for p in want.values()}
    assert {r.author_id: (r.person_id, r.identities) for r in persons.resolve_authors(table).collect()} == {
        i: (p, sizes[p]) for i, p in want.items()}
    assert persons.resolve_authors(table.limit(0)).isEmpty()


def solved(edges):
    """The weights as the solution of their equations."""
    nodes = sorted({x for e in edges for x in e})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    follow = np.zeros((n, n))
    for a, b in edges:
        follow[at[b], at[a]] = 1
    cites = follow.sum(axis=0)
    follow = np.where(cites > 0, follow / np.maximum(cites, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))))


def test_citation_weights_solve_their_equations(spark):
    rng = random.Random(1)
    edges = {(f"a{rng.randrange(30)}", f"a{int(rng.random() ** 3 * 40)}") for _ in range(90)} | {("c1", "c2"), ("c2", "c1")}
    table = spark.createDataFrame(sorted(edges), "citing_doi string, cited_doi string")
    edges = {e for e in edges if e[0] != e[1]}
    found = {r.doi: r for r in citations.citation_weights(table).collect()}
    want = solved(edges)
    assert found.keys() == want.keys() and all(abs(found[d].weight / want[d] - 1) < 1e-3 for d in want)
    assert all(found[d].n_citing == sum(b == d for _, b in edges) for d in want)
    assert citations.citation_weights(table.limit(0)).isEmpty()


def test_weights_of_loaded_works(spark, tiny_dir):
    edges = [(r.citing_doi, r.cited_doi) for r in jobs.citation_edges(spark, tiny_dir).collect() if r.citing_doi != r.cited_doi]
    want, found = solved(edges), jobs.citation_rank(spark, tiny_dir).collect()
    assert found and all(abs(r.weight / want[r.doi] - 1) < 1e-3 for r in found)


def test_renamed_columns_are_found_by_content(spark):
    before = spark.createDataFrame([(i, i % 7, f"t{i}", 1.0, None) for i in range(40)], "id int, a int, b string, c double, e int")
    after = spark.createDataFrame([(i, i % 7, f"t{i if i > 15 else -i}", 1.0, 1.0, None) for i in range(40)],
                                  "id int, x bigint, y string, c1 double, c2 double, f int")
    found = {(r.before_name, r.after_name): r.share for r in column_match.renamed_columns(before, after).collect()}
    assert found == {("a", "x"): 1.0, ("b", "y"): 25 / 40}  # t0 is equal in both
    assert column_match.renamed_columns(before, before).isEmpty()
