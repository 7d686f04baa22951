"""URL filter rules found through their rarest literal token.

A rule is a regular expression over a URL's address plus the literal tokens that
every matching address contains.  Rules are indexed by the token that fewest
addresses have; an address's tokens fetch the rules to try, and only those run
their expression.  A rule without a literal token is tried on every address.  The
matching rule of the highest rank decides.

URL parts: the host runs from after the first ``://`` to the first ``/``, ``?``
or ``#`` and has A-Z in lower case; the path follows, up to ``?`` or ``#``.  The
address is host, path and query, up to ``#``.
Odd rows: a null url, or one without ``://``, has empty parts and is allowed;
repeated pages are each judged alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.operators.matching import bounded_broadcast
from tagspark.session import checkpointed

#: (host, path, verdict): holds for the host and its subdomains where the path begins with the rule's.
HOST_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Words that mark a host as spam when they stand between its dots and dashes.
SPAM_WORDS = ("spam", "casino", "poker", "jackpot", "bets", "viagra", "pills", "porn", "xxx", "torrent", "warez", "payday")

#: Folders of pages that hold forms and account data instead of text.
FORM_FOLDERS = ("login", "signin", "signup", "register", "cart", "checkout", "cgi-bin", "wp-admin")

#: Endings of files that hold no text.
FILE_ENDINGS = ("jpg", "jpeg", "png", "gif", "svg", "ico", "mp3", "mp4", "avi", "zip", "gz", "rar", "exe", "apk", "dmg", "iso", "css", "js", "woff")

#: (expression, literal tokens): search results, session links, hosts that are bare numbers, and folders
#: that repeat three times on end, as crawlers find them in endless link loops.
ADDRESS_PATTERNS = (
    ("^[^/?]*/search[/?]", ("search",)),
    ("[?&]phpsessid=", ("phpsessid",)),
    ("^[0-9]{1,3}([.][0-9]{1,3}){3}(:[0-9]+)?([/?]|$)", ()),
    ("(/[^/?]+)\\1\\1(/|[?]|$)", ()),
)

TOKEN = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
RULE_FIELDS = "rule string, verdict string, pattern string, tokens array<string>, rank int"


def _tokens(text: str) -> list[str]:
    """The whole tokens of a literal that an address may go on after: its last one counts only if it ends there."""
    return sorted(set(re.findall("[a-z0-9\u0080-\U0010ffff]+(?=[^a-z0-9\u0080-\U0010ffff])", text.lower())))


def host_rule(host: str, path: str, verdict: str) -> tuple:
    """A rule for a host, its subdomains and the paths that begin with ``path``; longer ones rank higher."""
    return host + path, verdict, f"^(?:[^/?]*[.])?{re.escape(host)}{re.escape(path)}", _tokens(host + path), len(host + path)


def default_rules(spark: SparkSession, host_rules=HOST_RULES) -> DataFrame:
    """The rules in table form (``RULE_FIELDS``).

    Only host rules have a name.  All others block, and rank below them.
    """
    patterns = [(f"^(?:[^/?]*[.-])?{w}[.-]", [w]) for w in SPAM_WORDS]
    patterns += [(f"^[^/?]*/(?:[^?]*/)?{re.escape(w)}(?:[/?]|$)", _tokens(w + "/")) for w in FORM_FOLDERS]
    patterns += [(f"^[^/?]*/[^?]*[.](?i:{w})(?:[?]|$)", [w]) for w in FILE_ENDINGS]
    patterns += [(pattern, list(tokens)) for pattern, tokens in ADDRESS_PATTERNS]
    return spark.createDataFrame([host_rule(*r) for r in host_rules] + [(None, "block", p, t, 0) for p, t in patterns], RULE_FIELDS)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: str | Column) -> tuple[Column, Column, Column]:
    """Host, path and query; the query keeps its question mark."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    after = F.substr(rest, F.char_length(host) + 1)
    return _lower(host), F.regexp_extract(after, "^[^?#]*", 0), F.regexp_extract(after, "^[^?#]*([?][^#]*)", 1)


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """``rules`` with the one token each is filed under: of its tokens the rarest in ``tokens``, or none ('')."""
    own = rules.select("*", F.explode_outer(F.array_distinct("tokens")).alias("token")).drop("tokens")
    rarity = tokens.join(bounded_broadcast(own.select("token").distinct()), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    return (
        own.join(rarity, "token", "left")
        .groupBy("rule", "verdict", "pattern", "rank")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("token", F.lit("")).alias("token")))["token"].alias("token"))
    )


def judge(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """``pages`` with host, path, rule (the deciding rule's name, or null) and verdict.

    ``rules`` has the columns of ``RULE_FIELDS``; tokens are in lower case.  They
    run once per distinct address; the verdicts are joined back to the pages.
    Between rules of one rank the alphabetically last name decides.
    """
    spark = pages.sparkSession
    host, path, query = url_parts("url")
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path, "_address": F.concat(host, path, query)})
    addresses = checkpointed(spark, pages.select("_address").where("_address <> ''").distinct())
    tokens = addresses.select("_address", F.explode(F.array_distinct(F.regexp_extract_all(_lower(F.col("_address")), F.lit(TOKEN), F.lit(0)))).alias("token"))
    index = bounded_broadcast(checkpointed(spark, index_rules(default_rules(spark) if rules is None else rules, tokens)))
    found = (
        tokens.unionByName(addresses.select("_address", F.lit("").alias("token")))
        .join(index, "token")
        .where(F.expr("_address rlike pattern"))
        .groupBy("_address")
        .agg(F.max(F.struct("rank", "rule", "verdict")).alias("_best"))
    )
    # Read from a checkpoint, the verdicts join pages of one very common address in several tasks.
    return pages.join(checkpointed(spark, found), "_address", "left").select(
        *[pages[c] for c in pages.columns if c != "_address"],
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"),
    )
