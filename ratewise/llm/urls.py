"""Judge web addresses by rules, and by the words in their names where no rule fits.

Host names run words together (`bestcasinowin`), so they are split first.  The words of running text
and their frequencies say which split is likeliest (a Viterbi search over a unigram model).  Naive Bayes
then compares how likely the words of host and path are in names of unwanted and of ordinary sites.

Unwanted and ordinary names are learned from lists of words, mixed with running text.  A word on neither
list is as likely in one as in the other, so unknown names pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, fields
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.importance import SEPARATORS
from ratewise.llm.tables import pack, schema_of, unpack
from ratewise.llm.words import pieces

#: Words that mark names of sites with advertising, tracking, gambling, adult content, dubious goods or spam.
UNWANTED = """
ad ads advert adserver banner banners popup tracker tracking
bet bets betting bingo casino casinos gamble gambling jackpot lottery poker roulette slots
adult escort fetish nude porn porno sex sexy webcam xxx
cheap cialis pharmacy pill pills replica viagra
backlinks crack keygen loans payday spam torrent warez
""".split()

#: Words that mark names of ordinary sites.
ORDINARY = """
archive article author book books city college community company culture data docs education family
food garden guide health history house institute journal library magazine map museum music news
paper photo press project radio recipes research review school science society software sport
story study support team travel university wiki
""".split()

#: A word enters the dictionary if it makes up 1 / DICTIONARY of all words, so at most that many do.
DICTIONARY = 1 << 17
LONGEST_WORD = 24


@dataclass(frozen=True)
class Rule:
    """`verdict` for a host with its subdomains, and for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class NameModel:
    """Word frequencies of running text and of both kinds of names."""

    words: dict[str, int]
    total: int
    unwanted: Sequence[str] = field(default_factory=lambda: UNWANTED)
    ordinary: Sequence[str] = field(default_factory=lambda: ORDINARY)
    #: Share of unwanted sites.
    share: float = 0.1
    #: Share of a name's words that come from running text, whatever the site.
    mixed: float = 0.3

    def __post_init__(self):
        # Words of the lists are words, whether or not the texts have them.
        known = {*self.unwanted, *self.ordinary}
        typical = max(1, self.total // 10_000)
        self.frequency = {w: max(n, typical) if w in known else n for w, n in self.words.items()}
        self.frequency |= {w: typical for w in known - self.frequency.keys()}
        self.size = max(1, self.total) + typical * len(known)
        self.sides = [{w: names.count(w) / len(names) for w in names} for names in (self.unwanted, self.ordinary)]

    def _cost(self, word: str) -> float:
        """Surprise of a word; an unknown one costs more with every letter."""
        n = self.frequency.get(word)
        return math.log(self.size / n) if n else math.log(self.size) + 2.5 * len(word)

    def split(self, name: str) -> tuple[str, ...]:
        """The likeliest words that make up `name`."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min((best[at][0] + self._cost(name[at:end]), at) for at in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return tuple(reversed(words))

    def log_odds(self, words: Sequence[str]) -> float:
        """Logarithm of P(unwanted | words) / P(ordinary | words)."""
        odds = math.log(self.share / (1 - self.share))
        for word in words:
            text = self.mixed * self.frequency.get(word, 1) / self.size
            bad, good = [(1 - self.mixed) * side.get(word, 0) + text for side in self.sides]
            odds += math.log(bad / good)
        return odds


_NAME = re.compile(r"[^\x00-\x60\x7B-\x7F]+")


def names_of(host: str, path: str) -> list[str]:
    """Unsplit names in a host without its top-level domain, and in a path; numbers do not count."""
    return _NAME.findall(host.rpartition(".")[0] or host) + _NAME.findall(path.lower())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of each piece, merged while they stay small."""

    def merged(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    held, rows = [], 0
    for batch in batches:
        for piece in pieces(batch, "text"):
            split = pc.split_pattern_regex(pc.ascii_lower(piece.column("text").fill_null("")), pattern=SEPARATORS)
            counts = pc.value_counts(pc.list_flatten(split))
            held.append(pa.table([counts.field("values"), counts.field("counts")], ["word", "n"]))
            rows += len(counts)
            if rows > 2_000_000:
                held = [merged(held)]
                rows = len(held[0])
                if rows > 1_000_000:
                    yield from held.pop().combine_chunks().to_batches()
                    rows = 0
    if held:
        yield from merged(held).combine_chunks().to_batches()


def learn_names(texts: DataFrame, text: str = "text") -> NameModel:
    """Count the words of all `texts`.  At most `DICTIONARY` of them reach the driver."""
    counts = texts.select(texts[text].alias("text")).mapInArrow(_count_words, "word string, n bigint").where("word <> ''")
    words = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.length("word") <= LONGEST_WORD)
    # Longer words are left out of the total as well: no part of a name is that long.
    words = words.checkpoint()
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent = words.where(F.col("n") * DICTIONARY >= total)
    return NameModel({r.word: r.n for r in frequent.collect()}, total)


def _judge(shared, rules: Sequence[Rule]):
    """Function from hosts and paths to rules and verdicts; `shared` holds the fields of a `NameModel`."""
    by_host: dict[str, list[Rule]] = {}
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        by_host.setdefault(rule.host, []).append(rule)

    def ruling(host: str, path: str) -> Rule | None:
        """The longest rule that fits."""
        best, at = None, 0
        while at >= 0 and host:
            for rule in by_host.get(host[at:], ()):
                if path.startswith(rule.path):
                    if best is None or len(rule.host + rule.path) > len(best.host + best.path):
                        best = rule
                    break
            at = host.find(".", at) + 1 or -1
        return best

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = NameModel(**shared.value)
        split = lru_cache(1 << 16)(model.split)  # hosts and section names come again and again
        for batch in batches:
            fitting, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                rule = ruling(host, path)
                fitting.append(rule and rule.host + rule.path)
                if rule:
                    verdicts.append(rule.verdict)
                else:
                    words = [word for name in names_of(host, path) for word in split(name)]
                    verdicts.append("block" if model.log_odds(words) > 0 else "allow")
            columns = [batch.column(c) for c in ("row", "url", "host", "path")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(fitting, pa.string()), pa.array(verdicts, pa.string())], ["row", "url", "host", "path", "rule", "verdict"]
            )

    return judge


def judge_urls(pages: DataFrame, model: NameModel, rules: Sequence[Rule] = (), url: str = "url") -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict` (allow or block).

    The host goes from the first `://` to the next `/`, `?` or `#`, with A-Z in lower case; the path
    from there to the next `?` or `#`.  A null address or one without `://` has neither, and is judged
    by the share of unwanted sites alone: it passes.  The longest rule that fits decides; `rule` is its host and
    path.  All others are judged by their words.
    """
    lower = F.translate(F.regexp_extract("text", r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract("text", r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    packed = pack(pages, url, url).drop("doc")
    parts = packed.select(
        "row", F.col("text").alias("url"), F.coalesce(lower, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")
    )
    shared = pages.sparkSession.sparkContext.broadcast({f.name: getattr(model, f.name) for f in fields(model)})
    judged = parts.mapInArrow(
        _judge(shared, rules), f"{schema_of(parts, 'row')}, url string, host string, path string, rule string, verdict string"
    )
    return unpack(judged, pages, {url: F.col("url")} | {c: F.col(c) for c in ("host", "path", "rule", "verdict")})
