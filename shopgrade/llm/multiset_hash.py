"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors,
lane by lane modulo 2**32 (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing",
1997). So the order of paragraphs does not matter, and a stored fingerprint follows an edit given
only the paragraphs that came and went.

The vectors are drawn from a paragraph's SHA-256 by xxHash, which guards against accidents, not
against forgery. They are centred on zero and use half of a lane's bits, so sums hardly ever wrap,
and the angle between two fingerprints also shows how many paragraphs they share.

Everything here is an expression of built-in functions. Other columns play no part, repeated
rows get equal results, and no rows give no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128
LANE_BITS = 32

_RANDOM_BITS = 16
_PARAGRAPH = r"[^\r\n]+"


def fingerprint(text: Column | str = "text", lanes: int = LANES) -> Column:
    """The fingerprint of a text, as an array of ``lanes`` signed 32-bit integers.

    A paragraph is a line that is not empty, and counts as often as it occurs. A null or empty text
    has none, and gives all zeros. A text of any length is hashed whole, in time linear in its size.
    """
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH), 0)
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def lane_sum(hashed: Column, lane: Column) -> Column:
        def add(total: Column, digest: Column) -> Column:
            return total + F.shiftright(F.xxhash64(lane, digest), 64 - _RANDOM_BITS)

        return _wrap_to_int32(F.aggregate(hashed, F.lit(0).cast("long"), add))

    def all_lanes(hashed: Column) -> Column:
        return F.transform(
            F.lit(list(range(lanes))), lambda lane: lane_sum(hashed, lane)
        )

    # As the argument of a lambda, the digests are computed once instead of once per lane.
    return F.transform(F.array(digests), all_lanes)[0]


def add_paragraphs(
    stored: Column | str, paragraphs: Column | str, lanes: int = LANES
) -> Column:
    """A fingerprint after the paragraphs of a text were added to its document, anywhere."""
    change = fingerprint(paragraphs, lanes)
    return F.zip_with(
        stored, change, lambda had, added: _wrap_to_int32(had.cast("long") + added)
    )


def remove_paragraphs(
    stored: Column | str, paragraphs: Column | str, lanes: int = LANES
) -> Column:
    """A fingerprint after the paragraphs of a text were removed from its document."""
    change = fingerprint(paragraphs, lanes)
    return F.zip_with(
        stored, change, lambda had, gone: _wrap_to_int32(had.cast("long") - gone)
    )


def aggregate_fingerprints(stored: Column | str, lanes: int = LANES) -> Column:
    """An aggregate: the fingerprint of all paragraphs in a group, such as a shard or a corpus.

    It does not depend on how the paragraphs are ordered or divided among rows, and can be applied
    to its own results. Lanes are summed map-side, so no group is too large. Nulls are skipped.
    """
    sums = (F.sum(F.get(stored, lane).cast("long")) for lane in range(lanes))
    return F.transform(F.array(*map(F.zeroifnull, sums)), _wrap_to_int32)


def apply_edits(
    stored: DataFrame, edits: DataFrame, key: str = "doc_id", lanes: int = LANES
) -> DataFrame:
    """Bring a table of keys and their ``fingerprint`` up to date, without reading the documents.

    Each row of ``edits`` has a key and the texts ``added`` and ``removed``, which may be null or of
    any length. Their order does not matter, and repeated ones each count. A key's edits are summed
    map-side, however many. A key that is not stored starts from no paragraphs, stored rows that
    share a key all get its edits, and null is a key like any other. Other columns are ignored.
    """
    change = remove_paragraphs(fingerprint("added", lanes), "removed", lanes)
    net = (
        edits.select(F.col(key).alias("edited"), change.alias("change"))
        .groupBy("edited")
        .agg(aggregate_fingerprints("change", lanes).alias("change"))
    )
    known = stored.select(F.col(key).alias("known"), "fingerprint")
    sides = (F.coalesce(name, F.lit([0] * lanes)) for name in ("fingerprint", "change"))
    summed = F.zip_with(
        *sides, lambda had, moved: _wrap_to_int32(had.cast("long") + moved)
    )
    return known.join(net, F.expr("known <=> edited"), "full").select(
        F.coalesce("known", "edited").alias(key), summed.alias("fingerprint")
    )


def estimate_cosine_similarity(ours: Column | str, theirs: Column | str) -> Column:
    """From two fingerprints, an estimate from 0 to 1 of the cosine of their paragraph counts.

    Equal fingerprints give exactly 1, and that of no paragraphs gives 0 with any other. Otherwise
    the standard error is at most one over the square root of the lanes. Null gives null.
    """
    ours, theirs = (
        F.col(side) if isinstance(side, str) else side for side in (ours, theirs)
    )

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    cosine = F.try_divide(
        dot(ours, theirs), F.sqrt(dot(ours, ours) * dot(theirs, theirs))
    )
    clamped = F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    return F.when(ours == theirs, 1.0).when(ours != theirs, clamped)


def spelled(stored: Column | str) -> Column:
    """A fingerprint as lowercase hex, eight digits to a lane."""

    def digits(lane: Column) -> Column:
        return F.lpad(
            F.hex(lane.cast("long").bitwiseAND(2**LANE_BITS - 1)), LANE_BITS // 4, "0"
        )

    return F.lower(F.array_join(F.transform(stored, digits), ""))


def _wrap_to_int32(total: Column) -> Column:
    spare = 64 - LANE_BITS
    return F.shiftright(F.shiftleft(total, spare), spare).cast("int")
