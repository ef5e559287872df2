"""Approximate nearest neighbors by text similarity, in time linear in the catalog size.

Each term's postings are pruned to a *champion list*, the films where it has the highest weight
(Manning et al., 2008, section 7.1.3). Rare terms, which contribute most of the similarity, keep all
their postings. A film's candidates come from the champion lists of its terms, and the top
candidates are rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from cartreel.kernels.layout import flatten_lists, list_lengths
from cartreel.kernels.products import paired_scores
from cartreel.kernels.selection import top_k_per_row
from cartreel.operators.joins import lookup
from cartreel.operators.neighbors import collect_neighbors, exclude_self
from cartreel.operators.ranking import first_per_group
from cartreel.operators.tfidf import (
    TextModel,
    limit_duplicate_vectors,
    to_shared_term_lists,
)
from cartreel.operators.tiles import count_entries, apply_per_tile, tile_count
from cartreel.sources.scratch import materialize


def approximate_neighbor_lists(
    model: TextModel, k: int = 10, num_champions: int = 16
) -> DataFrame:
    """Return up to ``k`` ``neighbors``, with exact scores, for each film that has terms.

    ``num_champions`` is the champion list size per term; raising it improves recall but costs more.
    """
    # Hashes are cheaper than strings, and 64-bit collisions within a pair of films are negligible.
    hashed = to_shared_term_lists(model.vectors).withColumn(
        "terms", transform("terms", lambda term: xxhash64(term))
    )
    vectors = limit_duplicate_vectors(hashed, k + 1)
    pairs = _candidates(vectors, max(num_champions, k + 1))
    query_vectors = vectors.select("catalog_id", "signature", "terms", "weights")
    neighbor_vectors = vectors.selectExpr(
        "catalog_id neighbor_id", "row_no", "struct(terms, weights) other"
    )

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(len(batch))
            left = pa.table(batch.select(["terms", "weights"]))
            scores = paired_scores(
                left, rows, pa.Table.from_struct_array(batch["other"]), rows
            )
            pair_keys = batch.select(["signature", "neighbor_id", "row_no"])
            yield pair_keys.append_column("score", pa.array(scores))

    scored = lookup(
        lookup(pairs, query_vectors, ["catalog_id"]), neighbor_vectors, ["neighbor_id"]
    ).mapInArrow(
        rescore, "signature string, neighbor_id bigint, row_no bigint, score double"
    )
    signatures = model.vectors.select("catalog_id", "signature")
    neighbor_lists = lookup(
        signatures, collect_neighbors(scored.filter("score > 0"), k + 1), ["signature"]
    )
    return neighbor_lists.select(
        "catalog_id", exclude_self(col("neighbors"), k).alias("neighbors")
    )


def _postings(vectors: DataFrame) -> DataFrame:
    """Explode vectors into postings with one row per film and term.

    Casting weights to single precision removes rounding noise, so ties are reproducible.
    """
    entries = vectors.select("catalog_id", inline(arrays_zip("terms", "weights")))
    return entries.selectExpr("catalog_id", "terms as term", "float(weights) as weight")


def _candidates(vectors: DataFrame, num_champions: int) -> DataFrame:
    """Materialize the candidate ``catalog_id, neighbor_id`` pairs for exact rescoring.

    In a large group of near-duplicates, the same few films top the champion lists of all shared
    terms. Some candidates are therefore selected on rare terms only, where near-duplicates differ.
    """
    champions = materialize(
        first_per_group(
            _postings(vectors), ["term"], [desc("weight"), "catalog_id"], num_champions
        )
        .groupBy("term")
        .agg(collect_list(struct("catalog_id", "weight")).alias("best"))
        .selectExpr(
            "term", "best.catalog_id as champions", "best.weight as champion_weights"
        )
    )

    def select_candidates(postings: pa.Table) -> Iterator[pa.Table]:
        film_ids, film_idx = np.unique(
            postings["catalog_id"].to_numpy(), return_inverse=True
        )
        posting_idx, champion_ids = flatten_lists(postings["champions"])
        neighbor_ids, neighbor_idx = np.unique(
            champion_ids.to_numpy(), return_inverse=True
        )
        pair_keys, pair_idx = np.unique(
            film_idx[posting_idx] * len(neighbor_ids) + neighbor_idx,
            return_inverse=True,
        )
        rows, columns = np.divmod(pair_keys, len(neighbor_ids))

        weights = flatten_lists(postings["champion_weights"])[1].to_numpy()
        products = postings["weight"].to_numpy()[posting_idx] * weights
        is_rare = (list_lengths(postings["champions"]) < num_champions)[posting_idx]
        selected = np.union1d(
            top_k_per_row(rows, np.bincount(pair_idx, products), num_champions),
            top_k_per_row(
                rows, np.bincount(pair_idx, products * is_rare), num_champions // 2
            ),
        )
        yield pa.table(
            {
                "catalog_id": film_ids[rows[selected]],
                "neighbor_id": neighbor_ids[columns[selected]],
            }
        )

    num_tiles = tile_count(
        vectors.sparkSession, count_entries(vectors, "weights") * num_champions
    )
    joined = lookup(_postings(vectors.filter("copy = 1")), champions, ["term"]).drop(
        "term"
    )
    tiled = joined.withColumn("tile", pmod(xxhash64("catalog_id"), lit(num_tiles)))
    return materialize(
        apply_per_tile(
            tiled, num_tiles, select_candidates, "catalog_id bigint, neighbor_id bigint"
        )
    )
