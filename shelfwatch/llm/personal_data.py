"""Finding and masking personal data.

Four kinds have a definite form, and fixed patterns find them: e-mail addresses, IPv4
addresses, payment cards (with a valid check digit) and international phone numbers.

Other private strings have no common form: access keys, passwords, personal names and
streets. Candidates are longer strings with a digit, what follows words like "password",
capitalised words that are given names or follow a form of address, and words that name
streets. Several simple *labelers* vote on each: patterns of known forms, a gazetteer,
the words before it, and its surroundings or mixture of characters. None is reliable,
and there are no labelled examples. Expectation-maximisation estimates how often each
labeler is right from how they agree, for each group of candidates on its own, which
gives every combination of votes a probability. With these as labels, a naive Bayes
classifier is trained on the look of the candidates. It starts from the odds of a
candidate's votes, adds what its look tells, and decides.

Everything that is learned comes from counts over all candidates, grouped by votes
and features, of which there are a few hundred combinations at most.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.materialize import materialize

#: The definite kinds, in the order that settles ties. A match starts where the last one
#: ended or at the beginning of a run, and runs are never given back, so that long runs
#: take linear time; the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

#: Strings of at least eight of these characters, one of them a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_.@-]*+[0-9])[A-Za-z0-9+/_.@-]{8,}+"
#: Known forms: cloud access keys, hexadecimal digests and keys, e-mail and IPv4 addresses.
KNOWN_FORMS = r"^(?:[A-Z]{4}[0-9A-Z]{16}|[0-9a-f]{16,}|[^@]+@[^@]+\.[^@]+|[0-9]+(?:\.[0-9]+){3})$"
#: Well-known beginnings of access keys and tokens.
BEGINNINGS = r"^(?:AKIA|ASIA|ghp_|gho_|glpat-|xoxb-|xoxp-|sk-|sk_live_|AIza|eyJ)"
#: Words that announce private data, and words that announce harmless numbers.
PRIVATE_CONTEXT = r"(?i)(?:password|passwd|pwd|token|secret|key|login|account|iban|passport|mail|phone|card)\W*$"
HARMLESS_CONTEXT = r"(?i)(?:version|isbn|issn|doi|page|section|chapter|figure|date|build|release)\W*$"
CONTEXT_CHARS = 24

#: Words before a private string, with what may lie between, and those of them that announce nothing but passwords.
PASSWORD_WORDS = "password|passwd|pwd|passphrase|passwort|kennwort|contraseña|mot de passe"
PRIVATE_WORDS = f"{PASSWORD_WORDS}|token|secret|key|login|account|iban|passport|mail|phone|card"
GAP = r"(?:[^\p{L}\p{N}]{1,3}(?:is|was|ist|est|es))?[^\p{L}\p{N}]{1,4}"
#: What follows them, up to a space, quote or bracket, without closing punctuation.
ANNOUNCED = (
    rf"(?<![\p{{L}}\p{{N}}])(?=[^\s\"'`<>(){{}}\[\],;:=])(?<=(?<!\p{{L}})(?iu:{PRIVATE_WORDS}){GAP})"
    r"[^\s\"'`<>(){}\[\],;]*[^\s\"'`<>(){}\[\],;.:!?]"
)
#: Words that stand where a password would, but are none.
PLACEHOLDERS = r"(?i)^(?:str|string|text|int|bool|none|null|nil|true|false|required|optional|yes|no|see|the|an?|https?:.*)$"
#: Given names that are common in English, German, French or Spanish and are no other words.
GIVEN_NAMES = (
    "Aaron Adam Adrian Alan Albert Alejandro Alexander Alexandre Alfred Alice Amanda Amy Ana Andrea Andreas Andrew Andrés"
    " Angela Anna Anne Anthony Antoine Antonio Arthur Barbara Beatriz Benjamin Bernard Bernd Birgit Brian Camille Carla"
    " Carlos Carmen Caroline Catherine Charles Charlotte Christian Christine Christopher Claire Claudia Cristina Daniel"
    " David Deborah Diego Dieter Donald Dorothy Edward Elena Elizabeth Emily Emma Eric Eva Fernando Florian François"
    " Frédéric Gabriel George Gérard Hannah Hans Heinz Helen Helga Helmut Henry Inés Isabel Isabelle Jacques James Jan"
    " Javier Jean Jennifer Jessica Joan Johannes John Jonas Jorge José Joseph Juan Julia Julie Julien Jürgen Karen Karin"
    " Katharina Kevin Klaus Laura Laurent Lena Linda Lisa Louis Lucas Lucía Luis Lukas Manfred Manuel Margaret María Maria"
    " Marie Marta Martin Mary Matthew Matthias Maximilian Michael Michel Miguel Monika Nathalie Nicolas Nicole Olivier"
    " Pablo Patricia Patrick Paul Pedro Peter Philippe Pierre Rachel Rafael Raquel Rebecca Renate Richard Robert Ronald"
    " Sabine Samuel Sandra Sarah Sebastian Sergio Sophie Stefan Stephanie Stéphane Steven Susan Susanne Sylvie Teresa"
    " Thomas Timothy Ursula Uwe Véronique Victoria William Wolfgang Xavier Yves"
).split()
#: Forms of address, and other words after which a name usually follows.
TITLES = "mrs?|ms|dr|prof|herrn?|frau|monsieur|madame|señora?"
NAMING = f"{TITLES}|names?|called|dear|regards|heiße|lieber?|m'appelle|chère?|cher|llamo|querid[oa]|nombre|nom"
#: Capitalised words that may follow them, but are no names.
NO_NAMES = (
    "All|And|At|But|Client|Cliente|Clients|Colleagues|Customer|Customers|Damen|Doctor|Freund|Freunde|Friend|Friends|He|Herren|I|In|It"
    "|Kunde|Kunden|Madam|Madame|Minister|Monsieur|On|President|Professor|She|Sir|Team|That|The|They|This|We|You"
)
NAME = (
    rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:(?:{'|'.join(GIVEN_NAMES)})(?![\p{{L}}\p{{N}}])"
    rf"|(?<=(?<!\p{{L}})(?iu:{NAMING})[^\p{{L}}]{{1,4}}(?:(?:is|was|ist|est|es)\s)?)\p{{Lu}}[\p{{L}}'’]++)"
    r"(?:[\x20-]\p{Lu}[\p{L}'’]++){0,3}"
)
NAME_CONTEXT = (
    rf"(?iu)(?<!\p{{L}})(?:{NAMING}|contact|signed|patient|customer|employee|kunde)[^\p{{L}}]{{1,4}}(?:(?:is|was|ist|est|es)\s)?$"
)
#: Streets by their usual words, with or without a house number.
STREET = (
    r"(?<![\p{L}\p{N}])(?=[\p{Lu}0-9]|rue\s)(?:"
    r"(?:[0-9]{1,4}[a-zA-Z]?\x20)?(?:\p{Lu}\p{L}++\x20){1,3}(?:Street|Road|Avenue|Lane|Drive|Boulevard)"
    r"|\p{Lu}\p{L}*(?:straße|strasse|gasse|allee)(?:\x20[0-9]{1,4}[a-z]?)?"
    r"|(?:[0-9]{1,4},?\x20)?(?:rue|avenue|boulevard)\x20(?:de\x20la\x20|de\x20|du\x20|des\x20)?\p{Lu}\p{L}++"
    r"|(?:Calle|Avenida)\x20(?:de\x20la\x20|de\x20|del\x20)?\p{Lu}\p{L}++(?:,?\x20[0-9]{1,4})?"
    r")(?![\p{L}\p{N}])"
)
STREET_CONTEXT = r"(?iu)(?<!\p{L})(?:address|street|lives? (?:at|in|on)|adresse|anschrift|wohnt in der|habite|dirección|vive en)[^\p{L}\p{N}]{1,4}$"

#: Kinds that the classifier adds: strings with letters and numbers, which are one group of candidates, and three more groups.
SECRET, NUMBER = "secret", "number"
PASSWORD, PERSON, ADDRESS = "password", "name", "street"
#: How often a labeler is taken to be right before anything is known: one vote alone stays below a probability of 0.9.
USUALLY_RIGHT = 0.88
LABELERS = ("form", "gazetteer", "context", "mixture")
FEATURES = ("length", "digits", "cases", "marks", "before")
VOTES, LOOK = (f"struct<{', '.join(f'{name}: int' for name in names)}>" for names in (LABELERS, FEATURES))
SPANS = f"array<struct<start: int, place: int, kind: string, end: int, votes: {VOTES}, features: {LOOK}, core: struct<start: int, end: int>>>"
#: The binary logarithms of the values that running totals take at once, and of the characters in a chunk of text.
BLOCK_BITS, CHUNK_BITS = 6, 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once, also where lambdas in the body use it for each element."""
    return F.transform(F.array(value), body)[0]


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _before_each(values: Column, merge: Callable[[Column, Column], Column], levels: int = 3) -> Column:
    """For each position of an array of whole numbers, ``merge`` of 0 and all values before it.

    Blocks are merged first, and blocks of blocks, so that a text with very many
    matches takes time in proportion to them, not to their square.
    """
    size = 1 << BLOCK_BITS
    merged = lambda array, start, n: F.aggregate(F.slice(array, start, n), F.lit(0), merge)

    def found(array: Column) -> Column:
        if levels == 1:
            return F.transform(array, lambda _, i: merged(array, F.lit(1), i))
        numbers = F.sequence(F.lit(0), F.shiftright(F.size(array), BLOCK_BITS))
        blocks = F.transform(numbers, lambda b: merged(array, b * size + 1, F.lit(size)))
        within = lambda i: merged(array, i - i % size + 1, i % size)
        return _let(
            _before_each(blocks, merge, levels - 1),
            lambda earlier: F.transform(array, lambda _, i: merge(earlier[F.shiftright(i, BLOCK_BITS)], within(i))),
        )

    return _let(values, found)


def _matches(text: Column, pattern: str, seen: Callable[[Column, Column, Column], Column]) -> Column:
    """``seen(start, value, before)`` for all matches; offsets count code points from 0.

    ``before`` is the text since the start of the previous match.
    """
    parts = F.struct(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")
    )

    def placed(p: Column) -> Column:
        between, values = p["between"], p["values"]
        lengths = F.transform(values, lambda v, i: F.length(between[i]) + F.length(v))
        before = lambda i: F.concat(F.coalesce(F.get(values, i - 1), F.lit("")), between[i])
        return _let(
            _before_each(lengths, lambda total, x: total + x),
            lambda earlier: F.transform(values, lambda v, i: seen(earlier[i] + F.length(between[i]), v, before(i))),
        )

    return _let(parts, placed)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(IP),
        "card": F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _span(start: Column, value: Column, place: int, kind: Column, votes: Column, features: Column) -> Column:
    """A span; its core leaves out marks at both ends, such as the full stop after an address."""
    without = lambda marks: F.length(F.regexp_replace(value, marks, ""))
    core = F.struct(
        (start + F.length(value) - without(r"^[^\p{L}\p{N}]++")).alias("start"),
        (start + without(r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]++$")).alias("end"),
    )
    return F.struct(
        start.alias("start"),
        F.lit(place).alias("place"),
        kind.alias("kind"),
        (start + F.length(value)).alias("end"),
        votes.alias("votes"),
        features.alias("features"),
        core.alias("core"),
    )


def _spans_of_kind(text: Column, place: int, kind: str) -> Column:
    no_votes, no_features = F.lit(None).cast(VOTES), F.lit(None).cast(LOOK)
    seen = lambda start, value, _: F.when(
        _valid(kind, value), _span(start, value, place, F.lit(kind), no_votes, no_features)
    )
    could = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind, text.rlike("[0-9]"))
    return F.when(could, F.array_compact(_matches(text, PATTERNS[kind], seen))).otherwise(F.array().cast(SPANS))


def _vote(yes: Column, no: Column | None = None) -> Column:
    """1 for private, -1 for harmless, 0 for no opinion."""
    return F.when(yes, 1).when(no if no is not None else F.lit(False), -1).otherwise(0)


def _look(value: Column, before: Column) -> Column:
    """What the classifier sees of a candidate."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    upper, lower = value.rlike(r"\p{Lu}"), value.rlike(r"\p{Ll}")
    return F.struct(
        F.least(F.length(value) / 8, F.lit(5)).cast("int").alias("length"),
        (4 * digits / F.length(value)).cast("int").alias("digits"),
        (upper.cast("int") + 2 * lower.cast("int")).alias("cases"),
        value.rlike(r"[^\p{L}\p{N}]").cast("int").alias("marks"),
        before.rlike("[=:\"']\\s*$").cast("int").alias("before"),
    )


def _candidates(text: Column) -> Column:
    """Longer strings with a digit, with their votes and features."""

    def seen(start: Column, value: Column, before: Column) -> Column:
        before = F.right(before, F.lit(CONTEXT_CHARS))
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        letters = F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
        votes = F.struct(
            _vote(value.rlike(KNOWN_FORMS)).alias("form"),
            _vote(value.rlike(BEGINNINGS)).alias("gazetteer"),
            _vote(before.rlike(PRIVATE_CONTEXT), before.rlike(HARMLESS_CONTEXT)).alias("context"),
            _vote((digits >= 4) & (letters >= 4), letters == 0).alias("mixture"),
        )
        return _span(start, value, len(PATTERNS), F.when(letters > 0, SECRET).otherwise(NUMBER), votes, _look(value, before))

    return F.when(text.rlike("[0-9]"), _matches(text, CANDIDATE, seen)).otherwise(F.array().cast(SPANS))


def _words(text: Column, place: int, kind: str) -> Column:
    """Candidates for passwords, names or streets, with their votes and features."""
    pattern = {PASSWORD: ANNOUNCED, PERSON: NAME, ADDRESS: STREET}[kind]

    def seen(start: Column, value: Column, before: Column) -> Column:
        before = F.right(before, F.lit(CONTEXT_CHARS))
        if kind == PASSWORD:
            votes = (
                _vote(before.rlike(rf"(?iu)(?:{PASSWORD_WORDS}){GAP}$")),
                _vote(F.lit(False), value.rlike(PLACEHOLDERS)),
                # Next to each other, a word and a value are only sure to belong together by a sign between them.
                _vote(before.rlike("[=:\"'`]\\s*$"), F.lit(True)),
                _vote(value.rlike("[0-9]") & value.rlike(r"\p{L}"), value.rlike("^[0-9.-]+$")),
            )
        elif kind == PERSON:
            after_sentence = before.rlike(rf"(?iu)(?<!(?<!\p{{L}})(?:{TITLES}))[.!?\n][^\p{{L}}]*$")
            votes = (
                _vote(value.rlike(r"[\x20-]")),
                _vote(value.rlike(rf"^(?:{'|'.join(GIVEN_NAMES)})(?!\p{{L}})"), value.rlike(rf"^(?:{NO_NAMES})(?!\p{{L}})")),
                _vote(before.rlike(NAME_CONTEXT)),
                _vote(before.rlike(rf"(?iu)(?<!\p{{L}})(?:{TITLES})[.\s]{{1,2}}$"), after_sentence | value.rlike(r"\p{Lu}{2}")),
            )
        else:
            numbered, announced = value.rlike("[0-9]"), before.rlike(STREET_CONTEXT)
            votes = _vote(numbered), F.lit(1), _vote(announced), _vote(F.lit(False), ~numbered & ~announced)
        named = F.struct(*(vote.alias(name) for name, vote in zip(LABELERS, votes)))
        return _span(start, value, place, F.lit(kind), named, _look(value, before))

    could = text.rlike(f"(?iu){PRIVATE_WORDS}") if kind == PASSWORD else F.lit(True)
    return F.when(could, _matches(text, pattern, seen)).otherwise(F.array().cast(SPANS))


def _is_definite(span: Column) -> Column:
    return span["place"] < len(PATTERNS)


def _all_spans(text: Column) -> Column:
    """Definite spans, and the candidates that reach beyond them, in order of start, then kind.

    A key can hold digits that pass for a card. So a candidate goes only if a single
    definite span covers its core: an earlier one, or the next, which may start after
    the candidate's leading marks.
    """
    definite = (_spans_of_kind(text, place, kind) for place, kind in enumerate(PATTERNS))
    words = (_words(text, len(PATTERNS) + 1 + n, kind) for n, kind in enumerate((PASSWORD, PERSON, ADDRESS)))

    def uncovered(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(_is_definite(s), s["end"]).otherwise(0))

        def covered(s: Column, i: Column, reached: Column) -> Column:
            after = F.get(spans, i + 1)
            by_next = _is_definite(after) & (after["start"] <= s["core"]["start"]) & (after["end"] >= s["core"]["end"])
            return (reached[i] >= s["core"]["end"]) | F.coalesce(by_next, F.lit(False))

        return _let(
            _before_each(ends, _larger),
            lambda reached: F.filter(spans, lambda s, i: _is_definite(s) | ~covered(s, i, reached)),
        )

    return _let(F.sort_array(F.concat(*definite, _candidates(text), *words)), uncovered)


def estimate_reliabilities(votes: dict[tuple[int, ...], int], rounds: int = 50) -> list[float]:
    """How often each labeler is right when it votes, by expectation-maximisation over the numbers of each combination of votes.

    Labelers are taken to err independently. As many imagined votes as real ones are
    right at the rate ``USUALLY_RIGHT``, so that labelers which seldom meet another
    one's votes, or always vote alike, cannot confirm themselves.
    """
    reliable = [USUALLY_RIGHT] * len(LABELERS)
    for _ in range(rounds):
        private = {v: 1 / (1 + math.exp(-vote_odds(v, reliable))) for v in votes}
        for i in range(len(LABELERS)):
            cast = [(n, private[v] if v[i] > 0 else 1 - private[v]) for v, n in votes.items() if v[i]]
            total = sum(n for n, _ in cast) + 1
            reliable[i] = (sum(n * right for n, right in cast) + USUALLY_RIGHT * (total + 1)) / (2 * total)
    return reliable


def vote_odds(votes: tuple, reliable: list[float]) -> float | Column:
    """Log-odds of being private by the votes, which are numbers or columns."""
    return sum(vote * math.log(r / (1 - r)) for vote, r in zip(votes, reliable))


def train_classifier(counts: list[tuple[tuple[int, ...], tuple[int, ...], int]]) -> tuple[list[float], list[dict[int, float]]]:
    """From ``(votes, features, number)`` rows: the labelers' reliabilities, and naive Bayes log-odds of each feature's values."""
    votes: dict[tuple[int, ...], int] = defaultdict(int)
    for vote, _, n in counts:
        votes[vote] += n
    reliable = estimate_reliabilities(votes)
    total = [1.0, 1.0]
    seen: list[dict[int, list[float]]] = [defaultdict(lambda: [1.0, 1.0]) for _ in FEATURES]
    for vote, features, n in counts:
        private = 1 / (1 + math.exp(-vote_odds(vote, reliable)))
        for truth, share in enumerate((1 - private, private)):
            total[truth] += n * share
            for table, value in zip(seen, features):
                table[value][truth] += n * share
    return reliable, [{value: math.log(yes / no * total[0] / total[1]) for value, (no, yes) in table.items()} for table in seen]


def find_personal_data(
    docs: DataFrame, *, min_probability: float = 0.9, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, definite, spans`` for every document.

    Both are arrays of ``start, place, kind, end`` in order of start, then kind;
    offsets count code points, the end is exclusive. ``definite`` holds the four
    definite kinds, ``spans`` also what the classifier adds, which may overlap them; a string
    that it finds for two reasons is there once. A NULL or empty text has no spans. Rows that
    share an id are separate.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = materialize(docs.select(F.col(id_col).alias("doc_id"), _all_spans(text).alias("found")))
    private = learn_private(found.select("found"), min_probability)
    plain = lambda spans: F.transform(spans, lambda s: F.struct(*(s[name].alias(name) for name in ("start", "place", "kind", "end"))))
    return found.select(
        "doc_id",
        plain(F.filter("found", _is_definite)).alias("definite"),
        plain(private(F.col("found"))).alias("spans"),
    )


def learn_private(found: DataFrame, min_probability: float) -> Callable[[Column], Column]:
    """Train on all candidates in the column ``found``; returns what selects the definite and the private ones of such spans."""
    least = math.log(min_probability / (1 - min_probability))
    candidates = found.select(F.explode("found").alias("c")).filter("c.features is not null")
    groups: dict[int, list] = defaultdict(list)
    for place, votes, features, n in candidates.groupBy("c.place", "c.votes", "c.features").count().collect():
        groups[place].append((tuple(votes), tuple(features), n))
    models = {place: train_classifier(counts) for place, counts in sorted(groups.items())}

    def is_private(span: Column) -> Column:
        result = _is_definite(span)
        for place, (reliable, tables) in models.items():
            odds = vote_odds(tuple(span["votes"][name] for name in LABELERS), reliable)
            for name, table in zip(FEATURES, tables):
                known = F.create_map(*(F.lit(x) for pair in table.items() for x in pair))
                odds = odds + F.coalesce(known[span["features"][name]], F.lit(0.0))
            result = result | ((span["place"] == place) & (odds >= least))
        return result

    def once(spans: Column) -> Column:
        """Without candidates inside another one: an earlier one, or a longer next one that starts with them."""
        ends = F.transform(spans, lambda s: F.when(_is_definite(s), 0).otherwise(s["end"]))

        def inside(s: Column, i: Column, reached: Column) -> Column:
            after = F.get(spans, i + 1)
            by_next = (after["start"] == s["start"]) & (after["end"] > s["end"])
            return (reached[i] >= s["end"]) | F.coalesce(by_next, F.lit(False))

        return _let(
            _before_each(ends, _larger), lambda reached: F.filter(spans, lambda s, i: _is_definite(s) | ~inside(s, i, reached))
        )

    return lambda spans: _let(F.filter(spans, is_private), once)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """Replace each span by its kind in angle brackets; spans that overlap become one, named after the first.

    The text is cut into chunks first, so that reaching a span does not mean going through all text before it.
    """
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << CHUNK_BITS}}}"), F.lit(0))

    def masked(m: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first = F.shiftright(start, CHUNK_BITS)
            near = F.slice(m["chunks"], first + 1, F.shiftright(end - 1, CHUNK_BITS) - first + 1)
            return F.substring(F.array_join(near, ""), start % (1 << CHUNK_BITS) + 1, end - start)

        def piece(s: Column, i: Column) -> Column:
            done = m["done"][i]
            kind = F.concat(F.lit("<"), s["kind"], F.lit(">"))
            return F.when(s["start"] >= done, F.concat(part(done, s["start"]), kind)).otherwise("")

        last = F.array_max(F.transform(m["spans"], lambda s: s["end"]))
        return F.concat(F.array_join(F.transform(m["spans"], piece), ""), part(last, F.length(text)))

    def prepared(found: Column) -> Column:
        done = _before_each(F.transform(found, lambda s: s["end"]), _larger)
        return F.struct(found.alias("spans"), done.alias("done"), chunks.alias("chunks"))

    return _let(spans, lambda found: F.when(F.size(found) > 0, _let(prepared(found), masked)).otherwise(text))


def mask_personal_data(docs: DataFrame, *, min_probability: float = 0.9, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``; all rows and other columns stay, NULL texts too."""
    found = _all_spans(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    # Written with their rows, so that texts are searched once.
    rows = materialize(docs.select(F.struct("*").alias("row"), found.alias("found")))
    private = learn_private(rows.select("found"), min_probability)
    masked = mask(F.col(f"row.`{text_col}`"), private(F.col("found")))
    return rows.select(*((masked if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
