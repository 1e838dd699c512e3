"""Personal data in texts.

E-mail addresses, IP addresses, card numbers and international phone numbers have formats
that can be checked. Other personal numbers and disguised addresses can't be told from
ordinary text by format alone: generous patterns propose spans, which may overlap, and boosted
trees judge each by its format and the words before it. Of spans that overlap, the best ones stay,
so that numbers in a list are told apart. The threshold is the lowest score that keeps the wanted
precision on examples the trees haven't seen.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.spans import best_apart, clear_of, find_spans, no_spans

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

#: Each match starts where its run of characters starts, or right after the match before: the same
#: matches as without the condition, but long runs are read only once.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Generous patterns for what the trees judge.
NUMBER = r"(?<![0-9A-Za-z.+-])[0-9(][0-9()\x20./-]{5,30}[0-9](?![0-9A-Za-z])"
#: Shapes of single numbers, which may stand anywhere in a longer run of numbers.
_START, _END = r"(?<![0-9A-Za-z+])", r"(?![0-9A-Za-z])"
SHAPES = {
    "phone": r"(?:1[\x20.-])?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-]?)[0-9]{3}[\x20.-]?[0-9]{4}",
    "trunk_phone": r"0[0-9]{1,4}[\x20/.-][0-9]{3}[\x20.-]?[0-9]{3,4}|0[0-9]{1,2}[\x20/.-][0-9]{4}[\x20.-]?[0-9]{4}|0[0-9](?:[\x20.-][0-9]{2}){4}",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "card": r"[0-9]{12,19}|[0-9]{4}(?:(?:\x20[0-9]{4}){3}|(?:-[0-9]{4}){3})|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5}",
    "long_card": r"[0-9]{4}(?:[\x20-][0-9]{4}){3}[\x20-][0-9]{3}",
}
#: International numbers by how many groups of digits follow the first.
INTERNATIONAL = [rf"\+[0-9]{{1,15}}(?:[\x20().-]{{1,3}}[0-9]{{1,12}}){{{groups}}}" for groups in range(6)]
#: Seven digits with nothing but these signs between them: every card, phone and proposed number has them.
DIGITS = r"(?:[0-9][()\x20./-]*+){7}"
#: The middle of every IP address.
DOTS = r"\.[0-9]++\.[0-9]++\."
ADDRESS = rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}\x20?[\[(]at[\])]\x20?{_HOST}{{1,63}}(?:\x20?(?:[\[(]dot[\])]|\.)\x20?{_HOST}{{1,63}}){{1,5}}"

TRAINING_EXAMPLES = 1500
PRECISION = 0.98
CONTEXT_CHARS = 24


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of 10."""
    digits = F.reverse(_digits(match))
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.length(digits).between(12, 19) & (F.aggregate(places, F.lit(0), add) % 10 == 0)


#: By kind: pattern, check of a match, and a string every match holds.
FORMATS: dict[str, tuple[str, Callable[[Column], Column], str | None]] = {
    "email": (EMAIL, lambda match: F.lit(True), "@"),
    "ip": (IP, lambda match: match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), "."),
    "card": (CARD, _is_card, None),
    "phone": (PHONE, lambda match: F.length(_digits(match)).between(9, 15), "+"),
}

_TELLING = r"(?i)\b(?:tel|phone|call|fax|mobile|cell|ring|text|ssn|social security|passport|account|iban|contact|dial|telefon|appel|llame)"
_COUNTING = r"(?i)\b(?:order|total|page|version|isbn|item|invoice|sum|since|from|year|no|nr|id|about|build)\b"


def _features(span: Column) -> dict[str, Column]:
    """What the trees see of a proposed span: its format and the words before it."""
    match, before = span["match"], span["before"]
    groups = F.size(F.split(match, "[^0-9]+"))
    found = {
        "digits": F.length(_digits(match)),
        "groups": groups,
        "brackets": match.rlike(r"\([0-9]+\)"),
        "local_number": match.rlike(r"[0-9]{3}[-. ][0-9]{4}$"),
        "national_id": match.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        "date": match.rlike(r"^(?:19|20)[0-9]{2}[-/. ]|[-/. ](?:19|20)[0-9]{2}$"),
        "international": match.startswith("+"),
        "card": _is_card(match),
        "continues": before.rlike(r"\+[0-9]{1,3}[\x20().-]+$"),
        "coded": before.rlike("[A-Za-z]-$"),
        "at": match.rlike(r"[\[(]at[\])]"),
        "telling": before.rlike(_TELLING),
        "counting": before.rlike(_COUNTING),
    }
    return {name: column.cast("double") for name, column in found.items()}


def _with_check_digit(number: str) -> str:
    """The card number with its last digit changed so that the Luhn sum is right."""
    digits = [int(c) for c in reversed(re.sub("[^0-9]", "", number))]
    total = sum(sum(divmod(2 * d, 10)) if place % 2 else d for place, d in enumerate(digits) if place)
    return number[:-1] + str(-total % 10)


def training_examples(count: int = TRAINING_EXAMPLES) -> Iterator[tuple[str, list[str]]]:
    """Made-up sentences with a number or more, or an address, and which of these are personal."""
    draw = random.Random(7)
    personal = ["(###) ###-####", "###-###-####", "### ### ####", "0## ### ####", "###.###.####", "###-##-####", "0#### ######"]
    international = ["+# (###) ###-####", "+## ### #######", "+## ## #### ####"]
    cards = ["#### #### #### ####", "####-####-####-####", "################"]
    other = ["20##-0#-1#", "1#.0#.20##", "########", "################", "# ### ###", "###-#-##-######-#", "19## - 20##", "####/####", "## ## ## ##"]
    telling = ["call ", "phone: ", "Tel. ", "fax ", "my mobile is ", "ring me on ", "SSN ", "contact: ", "text me at "]
    counting = ["order ", "total ", "page ", "version ", "ISBN ", "invoice ", "since ", "about ", "part AB-"]
    plain = ["and the ", "it was ", "then ", "", "with ", "of them "]

    def number(shape: str) -> str:
        return re.sub("#", lambda _: str(draw.randrange(10)), shape)

    for _ in range(count):
        if draw.random() < 0.15:
            address = f"name{draw.randrange(99)} {draw.choice(['(at)', '[at]'])} mail.example"
            yield f"{draw.choice(telling + plain)}{address}", [address]
            continue
        shapes, words = draw.choice([personal, personal, other, other, international, cards]), draw.choice([telling, telling, counting, plain])
        numbers = [number(draw.choice(shapes)) for _ in range(1 if shapes is other or words is counting else draw.choice([1, 1, 1, 2, 3]))]
        if shapes is cards:
            numbers = [*map(_with_check_digit, numbers)]
        elif numbers[0].isdigit() and numbers[0] == _with_check_digit(numbers[0]):
            numbers[0] = numbers[0][:-1] + str((int(numbers[0][-1]) + 1) % 10)  # no card
        beside = draw.choice(["", "", number(" ##"), number(" 1##.1#.#.1##")])
        told = shapes in (international, cards) or (shapes is personal and words is not counting)
        yield f"{draw.choice(words)}{' '.join(numbers)}{beside} .", numbers if told else []


@dataclass(frozen=True)
class SpanJudge:
    """Boosted trees as text, and the score from which a span counts as personal."""

    trees: list[tuple[float, str]]
    names: list[str]
    threshold: float

    def score(self, features: dict[str, Column]) -> Column:
        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * _tree_column([line.strip() for line in tree.splitlines()[1:]], [features[n] for n in self.names])
        return total

    def select(self, spans: Column) -> Column:
        """The personal ones of ``spans``; of those that overlap, the ones with the best scores, then the longer ones."""
        seen = F.transform(spans, lambda s: F.struct(s.alias("span"), F.struct(*[c.alias(n) for n, c in _features(s).items()]).alias("features")))
        scored = F.transform(seen, lambda s: F.struct(s["span"].alias("span"), self.score({n: s["features"][n] for n in self.names}).alias("score")))

        def weighed(s: Column) -> Column:
            length = F.length(s["span"]["match"])
            weight = 1 + s["score"] - self.threshold + length / 1000
            return F.struct(*[s["span"][name].alias(name) for name in ("start", "end", "match")], weight.alias("weight"))

        best = best_apart(F.transform(F.filter(scored, lambda s: s["score"] >= self.threshold), weighed))
        return F.transform(best, lambda s: s.dropFields("weight"))


def _tree_column(lines: list[str], features: list[Column]) -> Column:
    """A tree's description (If, Else and Predict lines, consumed from the front) as an expression."""
    line = lines.pop(0)
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
    low = _tree_column(lines, features)
    lines.pop(0)  # Else
    return F.when(features[int(feature)] <= float(limit), low).otherwise(_tree_column(lines, features))


def _if(condition: Column, text: Column) -> Column:
    """``text`` where the condition holds, else an empty text, in which nothing is searched."""
    return F.when(condition, text).otherwise(F.lit(""))


def _proposed(text: Column, has_digits: Column) -> Column:
    """Spans that may be personal; they may overlap, and one may be there twice.

    Numbers are searched where ``has_digits`` holds, which it must for texts that match ``DIGITS``.
    """
    numbers = _if(has_digits, text)
    disguised = _if(F.contains(text, F.lit("at)")) | F.contains(text, F.lit("at]")), text)

    def spans(pattern: str, accept: Callable[[Column], Column], hint: str | None = None, overlapping: bool = True) -> Column:
        return find_spans(numbers, pattern, accept, hint, CONTEXT_CHARS, overlapping)

    def sized(least: int, most: int) -> Callable[[Column], Column]:
        return lambda match: F.length(_digits(match)).between(least, most)

    return F.concat(
        spans(NUMBER, sized(7, 17), overlapping=False),
        *[spans(f"{_START}(?:{shape}){_END}", _is_card if "card" in kind else sized(9, 15)) for kind, shape in SHAPES.items()],
        *[spans(shape + _END, sized(9, 15), "+") for shape in INTERNATIONAL],
        find_spans(disguised, ADDRESS, lambda match: F.lit(True), "at", CONTEXT_CHARS),
    )


def fit_judge(spark: SparkSession, examples: int = TRAINING_EXAMPLES, precision: float = PRECISION) -> SpanJudge:
    """Train on made-up examples and set the threshold on the fifth of them that is held out."""
    rows = [(i, text, personal) for i, (text, personal) in enumerate(training_examples(examples))]
    texts = spark.createDataFrame(rows, "number long, text string, personal array<string>").coalesce(1)
    spans = texts.select("number", "personal", F.explode(_proposed(F.col("text"), F.lit(True))).alias("span"))
    spans = spans.withColumn("label", F.array_contains("personal", F.col("span.match")).cast("double"))
    features = _features(F.col("span"))
    table = VectorAssembler(inputCols=[*features], outputCol="features").transform(
        spans.select("number", "label", *[column.alias(name) for name, column in features.items()])
    ).cache()
    model = GBTClassifier(maxIter=20, maxDepth=4, seed=7).fit(table.where("number % 5 <> 0"))
    judge = SpanJudge([(w, t.toDebugString) for w, t in zip(model.treeWeights, model.trees)], [*features], 0.0)
    held_out = table.where("number % 5 = 0").select(judge.score({n: F.col(n) for n in features}).alias("score"), "label")
    ranked = sorted(((r.score, r.label) for r in held_out.collect()), reverse=True)
    table.unpersist()
    threshold, right = float("inf"), 0.0
    for seen, (score, label) in enumerate(ranked, 1):
        right += label
        if right / seen >= precision and (seen == len(ranked) or ranked[seen][0] < score):
            threshold = score
    # A lower limit than the last personal span needs would only let others in.
    threshold = min((score for score, label in ranked if label and score >= threshold), default=threshold)
    return SpanJudge(judge.trees, judge.names, threshold)


def find_personal_data(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """``doc_id`` and a column of spans ``(start, end, match)`` for each kind, for every row of ``docs (doc_id, text)``.

    Kinds: email, ip, card, phone, and other for what the judge selects outside of these. A
    null text has no spans. Repeated rows are searched each time. Other columns are ignored.
    """
    text, has_digits = F.col("text"), F.col("has_digits")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Few texts hold long numbers. Two quick looks spare the others a search for every kind of number.
    texts = texts.withColumns({"has_digits": text.rlike(DIGITS), "has_dots": text.rlike(DOTS)})
    numbers = _if(has_digits, text)
    searched = {"email": text, "ip": _if(F.col("has_dots"), text), "card": numbers, "phone": numbers}
    checked = texts.withColumns(
        {kind: find_spans(searched[kind], pattern, accept, hint) for kind, (pattern, accept, hint) in FORMATS.items()}
        | {"proposed": _proposed(text, has_digits)}
    )
    # Spans that touch checked formats go first, so that they don't displace others.
    other = F.when(F.size("proposed") > 0, judge.select(clear_of("proposed", F.concat(*FORMATS)))).otherwise(no_spans())
    return checked.select("doc_id", *FORMATS, other.alias("other"))
