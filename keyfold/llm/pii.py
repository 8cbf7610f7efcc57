"""Personal data in texts: spans to redact, found with DataFrame functions only.

Patterns with strict checks give the base spans: e-mail addresses, IP addresses,
card numbers with a valid check digit and international phone numbers.  Looser
patterns propose further candidates, which may overlap.  Boosted trees over the
format and the context of a candidate decide which of them to add.  They learn from
the corpus: candidates that a strict check or an explicit key such as ``token =``
confirms are the examples, counted over all texts, and what distinguishes them from
the rest carries over to candidates without such proof.  Each kind's threshold is
set so that nearly all confirmed examples pass.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import column, read, stored

# Base kinds in the order of their listing, as (name, pattern).  Guards keep a search
# from starting inside a run that already failed, and possessive repeats from
# trying shorter runs, so long runs take linear time.
BASE = [
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
# Looser candidates, with the kind that an accepted one gets.
LOOSE = [
    ("card", r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{1,7}(?![0-9])"),
    ("phone", r"(?<![0-9])(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])"),
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[\[(](?i:at)[\])])\x20?[A-Za-z0-9-]{1,63}"
              r"(?:\x20?(?:\.|[\[(](?i:dot)[\])])\x20?[A-Za-z0-9-]{1,63}){1,4}"),
    ("secret", r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+"),
]
KINDS = ["email", "ip", "card", "phone", "secret"]
# What a text must hold for a pattern to be tried.
_NEEDS = {"email": r"@|[\[(](?i:at)[\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]",
          "phone": r"\+[0-9]|[0-9]{2}", "secret": r"[0-9]"}
# A private-use character cuts a text at its matches; one in the text itself is
# swapped for its neighbour, which no pattern treats differently.
_CUT, _SWAP = "\ue000", "\ue001"
_CONTEXT = 24
_KEY = r"(?i)(?:token|secret|password|passwd|key)\W{0,5}$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a text of digits ends in its right check digit."""
    def worth(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (i % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _pieces(text: Column, kind: str, pattern: str) -> Column:
    """The text cut at its matches: each piece's length, its ends, and every
    second piece, the matches, whole."""
    cut = F.split(F.regexp_replace(F.translate(text, _CUT, _SWAP), pattern, f"{_CUT}$0{_CUT}"), _CUT)
    return F.when(text.rlike(_NEEDS[kind]), F.transform(cut, lambda x, i: F.struct(
        F.length(x).alias("n"), F.left(x, F.lit(_CONTEXT)).alias("head"), F.right(x, F.lit(_CONTEXT)).alias("tail"),
        F.when(i % 2 == 1, x).alias("found"))))


def _matches(pieces: Column, kind: str) -> Column:
    """Structs of kind, start, end, the match and the characters around it.

    ``pieces`` must be a plain column; positions count code points.
    """
    def step(done: Column, piece: Column) -> Column:
        end = done["end"] + piece["n"]
        match = F.struct(F.lit(KINDS.index(kind)).alias("kind"), done["end"].alias("start"), end.alias("end"),
                         piece["found"].alias("found"), F.get(pieces, done["i"] - 1)["tail"].alias("before"),
                         F.get(pieces, done["i"] + 1)["head"].alias("after"))
        return F.struct((done["i"] + 1).alias("i"), end.alias("end"),
                        F.when(piece["found"].isNull(), done["all"]).otherwise(F.concat(done["all"], F.array(match))).alias("all"))

    none = F.expr("cast(array() as array<struct<kind:int,start:int,end:int,found:string,before:string,after:string>>)")
    start = F.struct(F.lit(0).alias("i"), F.lit(0).alias("end"), none.alias("all"))
    return F.when(F.size(pieces) > 1, F.aggregate(pieces, start, step, lambda done: done["all"])).otherwise(none)


def _valid(match: Column) -> Column:
    """Whether a match of a base pattern passes the strict check of its kind."""
    digits = _digits(match["found"])
    small = F.forall(F.split(match["found"], r"\."), lambda p: F.lpad(F.regexp_replace(p, "^0+(?=.)", ""), 4, "0") <= "0255")
    short = F.forall(F.split(match["found"], r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3)
    return (F.when(match["kind"] == 0, True).when(match["kind"] == 1, small & short)
            .when(match["kind"] == 2, F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False))
            .otherwise(F.length(digits).between(9, 15)))


def _features(match: Column) -> list[Column]:
    """Small whole numbers that describe a candidate's format and context."""
    found, before, after = match["found"], match["before"], match["after"]
    digits = F.length(_digits(found))
    letters = F.length(F.regexp_replace(found, r"[^A-Za-z]", ""))
    features = {
        "digits": F.least(digits, F.lit(20)),
        "letters": F.least(F.floor(letters / 8), F.lit(4)),
        "length": F.least(F.floor(F.length(found) / 8), F.lit(8)),
        "others": F.least(F.length(found) - digits - letters, F.lit(4)),
        "hex": found.rlike(r"^[0-9a-fA-F]+$"),
        "cased": found.rlike("[a-z]") & found.rlike("[A-Z]"),
        "joined": before.rlike(r"[\w.,/-]$") | after.rlike(r"^(?:[\w/-]|[.,]\w)"),
        "quoted": before.rlike("[\"'=:]\\s?$"),
        "hint": before.rlike(r"(?i)(?:card|phone|tel|call|mail|contact|id)\W{0,3}$"),
    }
    return [F.coalesce(c.cast("int"), F.lit(0)).alias(name) for name, c in features.items()]


FEATURES = ["kind", "digits", "letters", "length", "others", "hex", "cased", "joined", "quoted", "hint"]


def _overlaps(spans: Column, one: Column) -> Column:
    return F.exists(spans, lambda b: (b["start"] < one["end"]) & (one["start"] < b["end"]))


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (doc_id, base, loose), one per document.

    ``base`` holds the spans that pass their strict check.  ``loose`` holds all
    looser candidates with their features; ``proven`` marks those that a base span
    of their kind or an explicit key confirms.
    """
    patterns = [*BASE, *LOOSE]
    text = F.coalesce(column(docs, text_column), F.lit(""))
    # Separate steps, so that every pattern runs once over a text.
    cut = docs.select(column(docs, id_column).alias("doc_id"),
                      *[_pieces(text, kind, pattern).alias(f"p{i}") for i, (kind, pattern) in enumerate(patterns)])
    found = [_matches(F.col(f"p{i}"), kind) for i, (kind, _) in enumerate(patterns)]
    split = len(BASE)
    spans = cut.select("doc_id", F.concat(*found[:split]).alias("strict"), F.concat(*found[split:]).alias("loose"))
    spans = spans.select("doc_id", "loose", F.transform(F.filter("strict", _valid), lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))).alias("base"))

    def proven(m: Column) -> Column:
        same = F.filter("base", lambda b: b["kind"] == m["kind"])
        return _overlaps(same, m) | ((m["kind"] == KINDS.index("secret")) & F.coalesce(m["before"].rlike(_KEY), F.lit(False)))

    return spans.select("doc_id", "base", F.transform("loose", lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), proven(m).alias("proven"),
        *_features(m))).alias("loose"))


class BoostedTrees:
    """Depth-two trees boosted on logistic loss.

    Examples are given as counts of equal feature values, so training takes as
    many rows as there are combinations of values, however large the corpus.
    """

    def __init__(self, rows: list[tuple[dict[str, int], float, float]], rounds: int = 20, rate: float = 0.5):
        self.trees: list[tuple] = []
        positive, total = sum(r[1] for r in rows), sum(r[2] for r in rows)
        self.base = math.log((positive + 1) / (total - positive + 1))
        scores = [self.base] * len(rows)
        names = list(rows[0][0]) if rows else []
        for _ in range(rounds):
            chance = [1 / (1 + math.exp(-s)) for s in scores]
            pull = [(p - n * c, n * c * (1 - c)) for (_, p, n), c in zip(rows, chance)]
            every = range(len(rows))
            split = self._split(rows, pull, every, names)
            if split is None:
                break
            name, limit = split
            sides = []
            for side in ([i for i in every if rows[i][0][name] <= limit], [i for i in every if rows[i][0][name] > limit]):
                inner = self._split(rows, pull, side, names)
                groups = [side] if inner is None else [[i for i in side if rows[i][0][inner[0]] <= inner[1]],
                                                       [i for i in side if rows[i][0][inner[0]] > inner[1]]]
                steps = [rate * sum(pull[i][0] for i in g) / (sum(pull[i][1] for i in g) + 1) for g in groups]
                for group, step in zip(groups, steps):
                    for i in group:
                        scores[i] += step
                sides.append((inner, steps))
            self.trees.append((split, sides))
        self.scores = scores

    @staticmethod
    def _split(rows, pull, some, names):
        """The feature and limit that explain most of what is left, if any."""
        best, found = 1e-6, None
        g_all, h_all = sum(pull[i][0] for i in some), sum(pull[i][1] for i in some)
        for name in names:
            sums: dict[int, list[float]] = {}
            for i in some:
                one = sums.setdefault(rows[i][0][name], [0.0, 0.0])
                one[0] += pull[i][0]
                one[1] += pull[i][1]
            g = h = 0.0
            for value in sorted(sums)[:-1]:
                g, h = g + sums[value][0], h + sums[value][1]
                gain = g * g / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                if gain > best:
                    best, found = gain, (name, value)
        return found

    def score(self, candidate: Column) -> Column:
        """The score of a struct that has the features as fields."""
        def branch(inner, steps):
            return F.lit(steps[0]) if inner is None else F.when(candidate[inner[0]] <= inner[1], steps[0]).otherwise(steps[1])

        return reduce(lambda a, b: a + b, [
            F.when(candidate[name] <= limit, branch(*sides[0])).otherwise(branch(*sides[1]))
            for (name, limit), sides in self.trees], F.lit(self.base))


def _thresholds(model: BoostedTrees, rows: list[tuple[dict[str, int], float, float]], keep: float) -> list[float]:
    """For each kind the highest score that ``keep`` of its proven examples reach;
    infinite for a kind without any."""
    limits = []
    for kind in range(len(KINDS)):
        scored = sorted(((s, p) for s, (x, p, _) in zip(model.scores, rows) if x["kind"] == kind and p), reverse=True)
        need, limit = keep * sum(p for _, p in scored), math.inf
        for score, count in scored:
            if need <= 0:
                break
            need, limit = need - count, score
        limits.append(limit - 1e-9)
    return limits


def find_personal_data(docs: DataFrame, keep: float = 0.98, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Rows (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans), one per
    document.

    Counts and hash are of the base spans, written ``kind:start:end`` by kind, then
    start, with code points and an exclusive end.  ``spans`` lists base and added
    spans alike; nothing is added over a base span.  ``keep`` is the share of
    confirmed examples that passes a kind's threshold.  A null text has no spans.
    Repeated rows are searched each; other columns are not read.
    """
    found = stored(candidates(docs, id_column, text_column), "personal-data-candidates")
    # The features take few values, so this table stays small.
    table = (found.select(F.explode("loose").alias("m")).groupBy(*[F.col("m")[f].alias(f) for f in FEATURES])
             .agg(F.sum(F.col("m.proven").cast("long")).alias("proven"), F.count("*").alias("n")).orderBy(*FEATURES).collect())
    rows = [({f: r[f] for f in FEATURES}, float(r["proven"]), float(r["n"])) for r in table]
    model = BoostedTrees(rows)
    limits = F.array(*[F.lit(x) for x in _thresholds(model, rows, keep)])

    def bare(spans: Column) -> Column:
        return F.transform(spans, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    def listed(spans: Column) -> Column:
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(F.array_sort(spans), lambda m: F.concat_ws(
            ":", F.get(names, m["kind"]), m["start"].cast("string"), m["end"].cast("string"))), ",")

    def number_of(kind: int) -> Column:
        return F.size(F.filter("base", lambda m: m["kind"] == kind)).cast("long")

    added = F.filter("loose", lambda m: (model.score(m) >= F.get(limits, m["kind"])) & ~_overlaps(F.col("base"), m))
    return found.select("doc_id", "base", bare(added).alias("added")).select(
        "doc_id", *[number_of(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_distinct(F.concat("base", "added"))).alias("spans"))


def find_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    return find_personal_data(read(spark, tables_dir, "documents"))
