import random
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from streamtally.llm.arrays import rebatch_by_key
from streamtally.llm.components import EDGE_SCHEMA, connected_components
from streamtally.llm.staging import ScratchDir
from tests.llm.corpora import least_connected
from tests.support import create_shuffle_join_session


def test_connects_long_chain_and_star_across_partitions(spark):
    session = create_shuffle_join_session(spark)
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(nodes[:120]),
        *((nodes[120], leaf) for leaf in nodes[120:290]),
    ] * 2
    with ScratchDir(session) as scratch:
        labels = connected_components(
            session.createDataFrame(edges, EDGE_SCHEMA).repartition(8), scratch
        ).collect()
    assert sorted(labels) == [
        (node, label)
        for node, label in enumerate(least_connected(300, edges))
        if label < node
    ]


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatch_splits_only_at_key_boundaries(keys, batch_size):
    batches = (
        pa.record_batch({"key": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for batch in rebatched for key in batch] == keys
    assert all(previous[-1] < current[0] for previous, current in pairwise(rebatched))
