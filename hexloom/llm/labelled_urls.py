"""A small dataset of labelled URLs, for users without their own training data.

The URLs are synthetic. Both classes use the same subdomains, suffixes, filler words and path patterns. A blocked
URL differs only by a blocked keyword in its host or path, so those keywords are the only signal to learn.
"""

import json
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Keywords for gambling, adult, drug-selling, tracking, spam, fraud and piracy sites, one category per line.
BLOCKED_WORDS = """
    bets betting bingo bookmaker casino jackpot lottery poker roulette slots
    adult camgirl erotic escort hookup porn xxx
    cialis pills steroids viagra
    ads adserver affiliate popunder track tracker
    backlinks clickbait linkfarm spam
    giveaway payday phishing prize scam
    cracked keygen torrent warez""".split()

# Keywords for benign sites.
BENIGN_WORDS = """
    about academy archive article atlas bakery books campus city code college community council course daily design
    docs energy family farm forum free gallery garden guide health history home hotel institute journal kitchen lab
    learn library local magazine manual maps market museum music nature news notes open papers photo physics press
    project radio recipes research review school science shop society software sport studio theatre times tools
    travel university weather wiki window world""".split()

_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "en.", "static.")
_DOMAIN_SUFFIXES = (
    "com",
    "org",
    "net",
    "info",
    "io",
    "de",
    "fr",
    "co.uk",
    "example.com",
    "example.org",
    "example.net",
)
_PATH_PREFIXES = ("", "", "/en", "/de", "/fr", "/es", "/page", "/posts", "/2021/05")
_EXTENSIONS = ("", "", "/", ".html", ".php")

# Options for a syllable's leading consonants, vowel and trailing consonants.
_SYLLABLE_PARTS = (
    "b c ch d f g h j k l m n p pr r s sh sl sp st t th tr v w z".split(),
    "a e i o u".split(),
    ["", "", *"ck ll m n nd ng nt r s st t".split()],
)


def _random_filler_word(rng: random.Random) -> str:
    """Return a random benign word or pronounceable pseudoword."""
    pseudoword = "".join(
        rng.choice(options) for options in _SYLLABLE_PARTS * rng.randint(1, 3)
    )
    return rng.choice(BENIGN_WORDS) if rng.random() < 0.4 else pseudoword


def generate_url(blocked: bool, rng: random.Random) -> str:
    """Generate a random blocked or benign URL."""
    host_words, path_words = (
        [_random_filler_word(rng) for _ in range(rng.randint(min_words, 2))]
        for min_words in (1, 0)
    )
    if blocked:
        words = path_words if path_words and rng.random() < 0.4 else host_words
        words[rng.randrange(len(words))] = rng.choice(BLOCKED_WORDS)
    host_prefix = rng.choice(_SUBDOMAINS) + rng.choice(["", "-"]).join(host_words)
    slug = "-".join(path_words) or str(rng.randrange(10**5))
    return f"https://{host_prefix}.{rng.choice(_DOMAIN_SUFFIXES)}{rng.choice(_PATH_PREFIXES)}/{slug}{rng.choice(_EXTENSIONS)}"


def generate_labelled_urls(
    spark: SparkSession, n_urls: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate URLs (``url``), a third of them labelled ``blocked``. Deterministic for a given seed."""
    rng = random.Random(seed)
    labels = (i % 3 == 0 for i in range(n_urls))
    rows_json = json.dumps(
        [{"url": generate_url(blocked, rng), "blocked": blocked} for blocked in labels]
    )
    rows_array = from_json(
        lit(rows_json), "array<struct<url: string, blocked: boolean>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows_array))
