"""Allowing and blocking web addresses by rules, then by a learned classifier.

The longest rule that fits a url decides.  A url without a rule is judged by a
logistic regression on hashed character n-grams of its host and path, fitted on a
small table of labelled urls.  By default that table is made from words of unwanted and
of ordinary sites.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
#: How far one step of fitting goes.
RATE = 0.1
#: The share of unwanted urls to expect outside the labelled table.
UNWANTED_SHARE = 0.2

#: Words of sites that a text corpus should leave out: gambling, pills, pornography, link
#: spam, advertising servers, cracked software and swindles.
UNWANTED_WORDS = """
casino casinos slots jackpot roulette poker blackjack baccarat betting bets bookmaker gambling bingo lottery-win
viagra cialis pills meds cheap-meds steroids slimming-pills no-prescription
porn porno xxx sex sexy adult adult-video adult-chat nude naked escort escorts camgirls webcam-sex hentai milf erotic fetish hookup
spam link-farm spam-links backlinks buy-links seo-links article-farm traffic-bot buy-followers
ads adserver ad-server ads-click banner-ads popunder click-track track-pixel tracker-pixel
warez crack cracked keygen serial-key nulled free-download-crack
payday payday-loans quick-cash get-rich-quick easy-money binary-options free-money replica replica-watches fake-watches free-ringtones free-spins
""".split()
#: Words of ordinary sites, with many that share letters with the others.
ORDINARY_WORDS = """
news weather library university college school museum history science research physics chemistry biology mathematics
garden kitchen recipes cooking baking travel flights hotels trains maps city council government parliament law court
health hospital medicine pharmacy nursing care adult-education adult-learning therapist therapy sexual-health
music soundtrack racetrack trackfield theatre cinema film photos pictures gallery art design architecture
books reading poetry stories magazine journal daily post times press radio television
sports football cricket tennis cycling running climbing chess games puzzles
linux python java database software download downloads uploads docs documentation api developer code open-source cloud server
blog forum wiki questions answers community support help about contact careers search
shop store market cheap-flights discount offers free free-library freedom watches jewellery clothes shoes furniture
bank loans mortgage savings insurance economy trading finance money tax cash
animals cats dogs birds insects forest ocean mountains climate energy farm farming farmers
sussex essex middlesex alphabet better address adventure roads beads saddle shadow leads threads
cracker nutcracker firecracker link linked links click clicker pixel banner castle casting cassette pillow pillar medieval media
spanish spa sparkle slot-cars tabletop betony explorer analysis titles classic grape oxford saxophone maxim
english french german spain italy japan india africa europe
""".split()


def example_urls(words: Sequence[str], ordinary: Sequence[str] = ORDINARY_WORDS) -> list[str]:
    """Made-up urls with each word as a host, beside ordinary words, and in a path."""
    urls = []
    for n, word in enumerate([*words, *reversed(words)]):
        one, two, three = (ordinary[(n * step + step) % len(ordinary)] for step in (7, 11, 13))
        urls += [
            f"https://{word}.example.com/",
            f"http://www.{word}{one}.example.org/en/{n}",
            f"https://{two}-{word}.example.net/{three}/{n * 37}",
            f"https://{three}.example.com/{word}/{n * 11}.html",
            f"http://{one}.example.org/{two}-{word}",
        ]
    return urls


UNWANTED_URLS = example_urls(UNWANTED_WORDS)
ORDINARY_URLS = example_urls(ORDINARY_WORDS)


def url_parts(url_col: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    whole = r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, whole, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, whole, 2)


def _grams(text: str) -> np.ndarray:
    """Hashed features of the 3- to 6-grams of a host or a path; a word counts alike in both."""
    padded = f"^{text}$"
    grams = {padded[i : i + n] for n in (3, 4, 5, 6) for i in range(len(padded) - n + 1)}
    return np.fromiter((zlib.crc32(g.encode()) % FEATURES for g in grams), np.int64, len(grams))


def _split(url: str) -> tuple[str, str]:
    rest = url.partition("://")[2]
    host, slash, path = rest.partition("/")
    return host, slash + path


def fit_urls(unwanted: Sequence[str], ordinary: Sequence[str], steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights of the hashed n-grams, the bias last; positive speaks for blocking."""
    urls = [*unwanted, *ordinary]
    grams = [np.concatenate([_grams(text) for text in _split(url)]) for url in urls]
    held, sizes = np.concatenate(grams), np.array([len(g) for g in grams])
    starts = np.cumsum(sizes) - sizes
    labels = np.arange(len(urls)) < len(unwanted)
    model = np.zeros(FEATURES + 1)
    weights = model[:-1]
    # The bias stays at the odds within the table, so that n-grams alone explain the labels.
    model[-1] = np.log((len(unwanted) + 1) / (len(ordinary) + 1))
    # Every n-gram has its own step, so that rare ones are learned as fast as common ones.
    moved = np.full(FEATURES, 1e-12)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-(np.add.reduceat(weights[held], starts) + model[-1]))) - labels
        slope = np.bincount(held, np.repeat(miss, sizes), FEATURES) / len(urls) + decay * weights
        moved += slope**2
        weights -= RATE * slope / np.sqrt(moved)
    model[-1] = np.log(UNWANTED_SHARE / (1 - UNWANTED_SHARE))
    return model


def longest_rule(host: str, path: str, rules: Mapping[str, str]) -> str | None:
    """The longest rule (``host/path``) whose host is this one or above it."""
    labels = host.split(".")
    above = {".".join(labels[i:]) for i in range(len(labels))}
    fitting = [r for r in rules if (cut := r.find("/")) >= 0 and r[:cut] in above and path.startswith(r[cut:])]
    return max(fitting, key=lambda r: (len(r), r), default=None)


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    unwanted: Sequence[str] = UNWANTED_URLS,
    ordinary: Sequence[str] = ORDINARY_URLS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  ``rule`` is the deciding one,
    or NULL where the classifier decides; ``score`` is its probability of blocking.
    A NULL url, or one without ``://``, has an empty host and path, fits no rule and is
    judged like any other.
    """
    weights = fit_urls(unwanted, ordinary)
    rules = dict(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=100_000)
        def evidence(text: str) -> float:
            return float(weights[_grams(text)].sum())

        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            fits = [longest_rule(h, p, rules) for h, p in zip(hosts, paths, strict=True)]
            odds = [evidence(h) + evidence(p) + weights[-1] for h, p in zip(hosts, paths, strict=True)]
            scores = 1 / (1 + np.exp(-np.array(odds, float)))
            verdicts = [rules[r] if r else "block" if s >= 0.5 else "allow" for r, s in zip(fits, scores, strict=True)]
            columns = [*batch.columns, pa.array(fits, pa.string()), pa.array(verdicts, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "host", "path", "rule", "verdict", "score"])

    host, path = url_parts(url_col)
    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    schema = f"id {kind}, host string, path string, rule string, verdict string, score double"
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id_col)
