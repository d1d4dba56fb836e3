"""An exact Jaccard join on word shingles, filtered under several global token orders.

Two sets that are similar enough share a token in their prefixes, whatever the order of the tokens.
The prefixes under one order, rarest first, give the candidates. They must also share a prefix token
under each further order (Rong et al., 2013), and only then are their sets compared.

No step loses a link, but three keep the work near linear:

1. Documents with too many shingles that no other has are set aside before any set is shuffled.
2. Equal sets are joined as one.
3. Documents already known to be connected are not compared, so a large group of near copies costs
   about one comparison per member instead of one per pair.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from visitrisk.errors import InputError
from visitrisk.llm.components import connected_components, add_component_id
from visitrisk.llm.tables import (
    Materializer,
    hash_to_unit_interval,
    keep,
    deduplicate_by_key,
    hint_shuffle_hash,
    workspace,
)
from visitrisk.llm.texts import (
    Texts,
    Words,
    make_list_array,
    map_text_batches,
    lengths_to_offsets,
)
from visitrisk.operators.joins import salted_join, lookup_join

# A long list of documents under one shingle is joined in slices of this many.
POSTINGS_PER_SLICE = 500


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents link if the Jaccard index of their ``width``-word shingles reaches ``threshold``.

    ``orders`` is the number of token orders that filter the candidates; it never changes the result.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.width < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise InputError(
                f"Expected width >= 1, orders >= 1 and 0 < threshold <= 1: {self}"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so that a pair exactly on it is never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: Column) -> Column:
        """The fewest shingles that a set of this size shares with any set it links to."""
        above, below = self._ratio
        return call_function("div", size * above + below - 1, lit(below))

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        above, below = self._ratio
        return overlap * (below + above) >= (size + other_size) * above


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Per ``doc_id``: its ``n_shingles``, and as ``component_id`` the smallest id it reaches by links.

    Words lie between ASCII white space and have A to Z in lower case. Shingles are compared by their
    64-bit hashes. A ``text`` with fewer words than a shingle is one shingle; a null or wordless one
    has none and links with nothing. A pair exactly on the threshold links. Rows without an id are
    skipped, a repeated id gives one row, and other columns are ignored.
    """
    with workspace(documents.sparkSession) as store:
        members, profiles = _prepare_candidates(documents, similarity, store)
        grouped = add_component_id(
            members,
            "representative",
            _cluster_similar_sets(profiles, similarity, store),
        )
        return keep(grouped.select("doc_id", "n_shingles", "component_id"))


def find_similar_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """The links themselves, under the rules of ``near_duplicate_groups``.

    The first table has the ids ``a < b`` and the ``jaccard`` index of every linked pair of different
    sets. The second gives each ``doc_id`` its ``n_shingles`` and the ``representative`` that stands
    for its set in the pairs. Near copies all pair up, so ask for groups where groups are enough.
    """
    with workspace(documents.sparkSession) as store:
        members, profiles = _prepare_candidates(documents, similarity, store)
        unconnected = profiles.select("doc_id", "doc_id").limit(0)
        postings = store(
            _get_unresolved_postings(_build_postings(profiles), unconnected)
        )
        candidates = store(
            _generate_cross_component_pairs(postings, postings, similarity)
        )
        return keep(_verified(candidates, profiles, similarity)), keep(members)


def _prepare_candidates(
    documents: DataFrame, similarity: SimilaritySettings, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Every document with its ``representative``, and the profiles of the sets that may have a link."""
    texts = deduplicate_by_key(documents, "doc_id", "text")
    loners = store(_find_isolated_documents(texts, similarity))
    sets = store(
        _build_shingle_sets(
            texts.join(hint_shuffle_hash(loners), "doc_id", "left_anti"),
            similarity.width,
        )
    )
    filled = sets.where("n_shingles > 0")
    empty = sets.where("n_shingles = 0")
    firsts = store(
        filled.groupBy("digest").agg(F.min("doc_id").alias("representative"))
    )
    distinct = filled.join(
        hint_shuffle_hash(firsts.selectExpr("representative AS doc_id")),
        "doc_id",
        "left_semi",
    )

    copies = lookup_join(
        filled.select("doc_id", "n_shingles", "digest"), firsts, ["digest"]
    ).drop("digest")
    alone = loners.union(empty.select(*loners.columns)).withColumn(
        "representative", col("doc_id")
    )
    return copies.unionByName(alone), store(
        _build_set_profiles(store(distinct), similarity, store)
    )


def _build_shingle_sets(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Size and digest of each set, and those of its ``shingles`` in the lowest ``share`` of all hashes."""
    schema = "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>"
    return map_text_batches(texts, partial(_shingle_batch, width, share), schema)


def _shingle_batch(width: int, share: float, batch: pa.RecordBatch) -> dict:
    texts = Texts.of(batch["text"])
    words = Words.of(
        Texts(np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.offsets)
    )
    hashes = words.window_hashes(width)
    highest = min(int(share * 2**64), 2**64 - 1)
    sizes, digests, wanted = [], [], []
    for begin, end in pairwise(words.offsets.tolist()):
        shingles = np.sort(hashes[begin:end][: max(1, end - begin - width + 1)])
        shingles = np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
        sizes.append(len(shingles))
        digests.append(xxh3_128_digest(shingles))
        wanted.append(shingles[shingles <= highest])
    lists = make_list_array(
        lengths_to_offsets([len(each) for each in wanted]),
        np.concatenate(wanted).view(np.int64),
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "digest": digests,
        "shingles": lists,
    }


def _find_isolated_documents(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Documents that provably link with nothing, by the shingles that occur in them alone.

    The proof needs only a share of ``1 - threshold`` of a set, so only a somewhat larger range of the
    hashes is counted over the corpus. A document for which that is not enough goes on to the join.
    """
    sets = _build_shingle_sets(
        texts, similarity.width, share=1.5 * (1 - similarity.threshold)
    )
    size = col("n_shingles")
    return (
        sets.select("doc_id", size, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("documents"),
            F.min("doc_id").alias("doc_id"),
            F.min(size).alias("n_shingles"),
        )
        .where("documents = 1")
        .groupBy("doc_id", size)
        .count()
        .where(size - col("count") < similarity.least_overlap(size))
        .drop("count")
    )


def _build_set_profiles(
    sets: DataFrame, similarity: SimilaritySettings, store: Materializer
) -> DataFrame:
    """Each set's ``size``, the shingles that it ``shares`` with any other, and its ``prefixes``.

    Unshared shingles come first in every order. They use up the prefix but cannot match.
    """
    tokens = sets.select(
        "doc_id",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequencies = store(
        tokens.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    length = (F.size("tokens") - similarity.least_overlap(col("size")) + 1).cast("int")
    prefixes = [
        F.slice(
            sort_array(transform("tokens", partial(_token_sort_key, order))), 1, length
        )["shingle"]
        for order in range(similarity.orders)
    ]
    return (
        lookup_join(tokens, frequencies, ["shingle"])
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(collect_list(struct("frequency", "shingle")).alias("tokens"))
        .where(length > 0)
        .select(
            "doc_id",
            "size",
            col("tokens.shingle").alias("shares"),
            array(*prefixes).alias("prefixes"),
        )
    )


def _token_sort_key(order: int, token: Column) -> Column:
    """A token's sort key. Order 0 is by frequency; the others shuffle ever wider bands of frequency."""
    band = floor(log2(token.frequency) / (2 * order)) if order else token.frequency
    tie = xxhash64(token.shingle, lit(order))
    return struct(band.alias("band"), tie.alias("tie"), token.shingle.alias("shingle"))


def _cluster_similar_sets(
    profiles: DataFrame, similarity: SimilaritySettings, store: Materializer
) -> DataFrame:
    """The components of the linked sets.

    First every document under a prefix token is compared with one of them. After that, pairs are
    open only between different components. While they are many, a growing share of them is compared,
    which merges components and closes most of the others. The last pass takes all that are open.
    """

    def links_among(candidates: DataFrame) -> DataFrame:
        return _verified(store(candidates), profiles, similarity).select("a", "b")

    postings = _build_postings(profiles)
    components = connected_components(
        links_among(_generate_pivot_pairs(postings, similarity)), store
    )
    budget = postings.count()
    for attempt in count(1):
        postings = store(_get_unresolved_postings(postings, components))
        open_pairs = postings.where("is_outsider").agg(F.sum("listed")).first()[0]
        if not open_pairs:
            break
        share = budget * 4**attempt / open_pairs
        partners = postings.where(hash_to_unit_interval("doc_id", lit(attempt)) < share)
        links = links_among(
            _generate_cross_component_pairs(postings, partners, similarity)
        )
        components = connected_components(components.union(links), store)
        if share >= 1:
            break
    return components


def _build_postings(profiles: DataFrame) -> DataFrame:
    """Each first-order prefix token with its set, and as ``reach`` the set's tokens from it on."""
    tokens = profiles.selectExpr(
        "doc_id", "size", "size(shares) AS shared", "posexplode(prefixes[0])"
    )
    return tokens.selectExpr(
        "col AS shingle", "doc_id", "size", "shared - pos AS reach"
    )


def _generate_pivot_pairs(
    postings: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pairs each posting with that of its shingle which has the fewest rarer shingles before it."""
    before = (col("size") - col("reach")).alias("before")
    pivots = postings.groupBy("shingle").agg(
        F.min(struct(before, "doc_id", "size", "reach")).alias("other")
    )
    return _apply_positional_filter(
        lookup_join(postings, pivots, ["shingle"]).where("doc_id != other.doc_id"),
        similarity,
    )


def _get_unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """The postings of shingles under which several components meet; outsiders are not in the largest."""
    labelled = add_component_id(
        postings.select("shingle", "doc_id", "size", "reach"), "doc_id", components
    )
    lists = (
        labelled.groupBy("shingle", "component_id")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("listed"),
            F.max(struct("count", "component_id")).alias("largest"),
        )
        .where("listed > largest.count")
    )
    is_outsider = col("component_id") != col("largest.component_id")
    return (
        lookup_join(labelled, lists, ["shingle"])
        .withColumn("is_outsider", is_outsider)
        .drop("largest")
    )


def _generate_cross_component_pairs(
    postings: DataFrame, partners: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    slices = ceil(col("listed") / POSTINGS_PER_SLICE)
    outsiders = postings.where("is_outsider").withColumn(
        "slice", explode(sequence(lit(0), slices - 1))
    )
    others = partners.select(
        "shingle",
        pmod(xxhash64("doc_id"), slices).alias("slice"),
        struct("doc_id", "size", "reach", "component_id").alias("other"),
    )
    pairs = outsiders.join(others, ["shingle", "slice"]).where(
        "component_id != other.component_id"
    )
    return _apply_positional_filter(pairs, similarity)


def _apply_positional_filter(
    pairs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """The distinct pairs that would link if everything from their common shingle on were common too."""
    most = least("reach", "other.reach").cast("long")
    return (
        pairs.where(similarity.is_reached(most, col("size"), col("other.size")))
        .select(
            least("doc_id", "other.doc_id").alias("a"),
            greatest("doc_id", "other.doc_id").alias("b"),
        )
        .distinct()
    )


def _verified(
    candidates: DataFrame, profiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """The candidates that share a prefix token under every further order and then prove similar enough.

    A set that is in very many candidates is copied to several tasks.
    """
    pairs = candidates
    for side in ("a", "b"):
        profile = struct("size", "shares", "prefixes").alias(f"of_{side}")
        pairs = salted_join(
            pairs, profiles.select(col("doc_id").alias(side), profile), side, candidates
        )
    a = col("of_a")
    b = col("of_b")
    overlap = col("overlap")
    filters = [
        arrays_overlap(a.prefixes[order], b.prefixes[order])
        for order in range(1, similarity.orders)
    ]
    common = when(
        reduce(and_, filters, lit(True)), F.size(array_intersect(a.shares, b.shares))
    )
    # As a one-row generator, the intersection is not computed again for the filter.
    return (
        pairs.withColumn("overlap", explode(array(common.cast("long"))))
        .where(similarity.is_reached(overlap, a["size"], b["size"]))
        .select(
            "a", "b", (overlap / (a["size"] + b["size"] - overlap)).alias("jaccard")
        )
    )
