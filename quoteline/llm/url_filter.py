"""Blocking of web pages by their address."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import cache
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.sources.folder import read_table

#: One of these terms blocks an address. Each line holds the forms of one term.
STRICT_TERMS = (
    "casino casinos", "escort escorts", "hentai", "poker", "porn porno pornography pornographic pornstar", "roulette", "sex", "viagra", "warez", "xxx",
)
#: Innocent alone; two different ones block, or one with any of HINTS.
SOFT_TERMS = (
    "ad ads adserver", "adult adults", "bet bets betting", "cams", "escorting", "gambling gamble", "jackpot jackpots", "keygen keygens", "lottery lotto",
    "malware", "nude nudes", "payday", "phishing", "pill pills", "popup popups", "replica replicas", "slots", "spam", "torrent torrents",
)
#: Words of trade and offers, which only count beside a soft term.
HINTS = (
    "bonus", "cheap", "click clicks", "coupon coupons", "crack cracked", "deal deals", "discount discounts", "farm", "free", "girls", "hot", "loan loans",
    "online", "prize prizes", "serial serials", "track tracker tracking", "win wins winner", "x",
)
#: Terms that also count inside a longer word, such as "bestcasino24", as no common word holds them.
INSIDE_WORDS = ("casino", "hentai", "porn", "viagra", "warez", "jackpot")
#: Phrases in which a term is innocent.
INNOCENT = (
    "adult-education", "adult-learning", "adult-literacy", "same-sex", "sex-ed", "sex-education", "sex-ratio", "spam-filter", "anti-spam", "anti-malware",
    "malware-removal", "gambling-addiction", "escort-ship", "replica-set", "poker-face", "nude-colour", "nude-color", "national-lottery", "ad-hoc",
)
#: Weight from which distinct terms block together. Seven hints weigh less than one soft term.
BLOCK_AT = 1.0
URL_VOCABULARY = (
    {forms: BLOCK_AT for forms in STRICT_TERMS} | {forms: BLOCK_AT * 7 / 8 for forms in SOFT_TERMS} | {forms: BLOCK_AT / 8 for forms in HINTS}
)

#: (verdict, host and path) of pages decided without looking at their words.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


_SIGNS = re.compile(r"[^\w]|_")


@cache
def _matcher(vocabulary: tuple[str, ...]):
    """The name of each form of a term, and an automaton of all forms and innocent phrases."""
    import ahocorasick

    names = {form: forms.split()[0] for forms in vocabulary for form in forms.split()}
    found = ahocorasick.Automaton()
    for term in (*names, *INNOCENT):
        found.add_word(term, term)
    found.make_automaton()
    return names, found


def _lies_in(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    return any(first <= start and end <= last for first, last in spans)


def terms_in(url: str | None, vocabulary: tuple[str, ...]) -> list[str]:
    """The terms of ``vocabulary`` (each the forms of one, the first naming it) that stand in ``url``, in order.

    A word ends where a letter does: "free-bets" has "bets", "alphabets" does not. Only
    INSIDE_WORDS count within a word, and nothing counts within an INNOCENT phrase.
    A single letter beside "=" is a parameter's name or value and no word, as in "ref=x".
    """
    text = unquote(url or "").lower()
    names, automaton = _matcher(vocabulary)
    # Any sign between the words of a phrase reads as a hyphen.
    found = [(end - len(term) + 1, end + 1, term) for end, term in automaton.iter(_SIGNS.sub("-", text))]
    whole = [m for m in found if not (m[0] and text[m[0] - 1].isalpha()) and not text[m[1] : m[1] + 1].isalpha()]
    innocent = [m[:2] for m in whole if m[2] in INNOCENT]
    terms = {}
    for start, end, term in sorted(found):
        parameter = len(term) == 1 and "=" in text[max(start - 1, 0) : end + 1]
        if term in names and not parameter and ((start, end, term) in whole or term in INSIDE_WORDS) and not _lies_in(start, end, innocent):
            terms[names[term]] = None
    return list(terms)


def host_of(url: Column) -> Column:
    """What follows the first "://" up to "/", "?" or "#", with A-Z in lower case; else empty."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to "?" or "#"; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, or null.

    A rule's part before its first "/" fits that host and its subdomains, the rest
    fits paths that start with it.
    """
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = rule.partition("/")
        at_host = (host == domain) | host.endswith(f".{domain}")
        fitting.append(F.when(at_host & path.startswith(slash + rest), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<verdict:string,rule:string>"))


def judge_urls(
    pages: DataFrame,
    vocabulary: Mapping[str, float] = URL_VOCABULARY,
    rules: Sequence[tuple[str, str]] = URL_RULES,
    block_at: float = BLOCK_AT,
) -> DataFrame:
    """Add host, path, rule, verdict and terms to ``pages`` by their column ``url``.

    ``vocabulary`` gives the weight of each term, written as its forms with spaces between.

    The longest fitting rule decides; without one, a page is blocked when the
    distinct vocabulary terms in its whole address weigh ``block_at`` or more together.
    A null or malformed address has no host, path or rule, and is allowed if it
    holds no terms. Columns of these names are replaced.
    """
    weights = dict(vocabulary)
    names = tuple(weights)

    @F.pandas_udf("array<string>")
    def terms(urls: pd.Series) -> pd.Series:
        return urls.map(lambda url: terms_in(url, names))

    weight = F.create_map(*[F.lit(x) for forms, value in weights.items() for x in (forms.split()[0], value)])
    total = F.aggregate("terms", F.lit(0.0), lambda so_far, term: so_far + weight[term])
    return (
        pages.withColumn("host", host_of(F.col("url")))
        .withColumn("path", path_of(F.col("url")))
        .withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("terms", terms("url"))
        .withColumn("rule", F.col("_rule.rule"))
        .withColumn("verdict", F.coalesce(F.col("_rule.verdict"), F.when(total >= block_at, "block").otherwise("allow")))
        .drop("_rule")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may enter the corpus, by its address."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "terms")
