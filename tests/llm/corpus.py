"""Made-up prose for the tests, and plain versions of the operators to compare with."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import duckdb

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = """shard side lane content node score matches findings host block start ids key windows part
    words digest n_rows pattern terms rank a e""".split()


def random_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> list[str]:
    draw, copy = random.Random(seed), list(words)
    for _ in range(n_edits):
        at = draw.randrange(len(copy))
        copy[at : at + draw.randrange(2)] = [
            f"x{draw.randrange(10**6)}"
        ] * draw.randrange(2)
    return copy


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(
    ids: Iterable[int], links: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """The smallest id that each id reaches."""
    neighbours, smallest = defaultdict(set), {}
    for one, other in links:
        neighbours[one].add(other)
        neighbours[other].add(one)
    for first in sorted(ids):
        frontier = [first]
        while frontier:
            if (node := frontier.pop()) not in smallest:
                smallest[node] = first
                frontier += neighbours[node]
    return smallest


def brute_force_jaccard(
    rows: list[tuple], percent: int = 80, n: int = 5
) -> list[tuple]:
    """Sorted rows of id, set size, component and number of links."""
    sets = []
    for _, text in rows:
        words = split(ascii_lower(text))
        sets.append(
            {
                tuple(words[at : at + n])
                for at in range(max(len(words) - n + 1, bool(words)))
            }
        )
    n_links, links = [0] * len(rows), []
    for (one, a), (other, b) in combinations(enumerate(sets), 2):
        shared = len(a & b)
        if shared and 100 * shared >= percent * (len(a) + len(b) - shared):
            links.append((rows[one][0], rows[other][0]))
            n_links[one] += 1
            n_links[other] += 1
    roots = reference_components((doc_id for doc_id, _ in rows), links)
    return sorted(
        (doc_id, len(own), roots[doc_id], count)
        for (doc_id, _), own, count in zip(rows, sets, n_links)
    )


def collect_sorted_tuples(frame) -> list[tuple]:
    """A frame's rows in the order of their printed form, or of their ids where all have one."""
    rows = [tuple(row) for row in frame.collect()]
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row)))


def run_statement(statement: str, folder: str) -> list[tuple]:
    """The sorted rows of a statement over the tables in a folder."""
    with duckdb.connect() as database:
        for name in ("documents", "labels", "benchmark"):
            database.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return sorted(database.sql(statement).fetchall())
