"""Brute-force reference implementations used to verify the operators."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import xxhash
from tokenizers import Tokenizer

from flowsieve.llm.pieces import tokenizer_file


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def packed(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def local_alignment_score(query: Sequence, passage: Sequence) -> int:
    row, best_score = [0] * (len(passage) + 1), 0
    for query_token in query:
        prev_row, row = row, [0]
        for j, token in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if query_token == token else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def hamming_clusters(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    left, right = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return smallest_reachable(
        fingerprints, zip(ids[left].tolist(), ids[right].tolist(), strict=True)
    )


def article_text(page: str | None) -> str:
    """Extract the text of a sample page. Assumes the page has a single plain ``<article>`` element."""
    article = re.search(r"<article>(.*)</article>", page or "", re.DOTALL)
    blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
    lines = (
        " ".join(html.unescape(re.sub("</?b>", "", block).replace("<br>", " ")).split())
        for block in blocks
    )
    return "\n".join(filter(None, lines))
