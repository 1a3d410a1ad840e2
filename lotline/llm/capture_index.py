"""A two-level index of web captures.

Index lines are sorted by a URL key with the host reversed, so that a site's pages are contiguous. They
are stored in gzip blocks, and a block index holds only a short separator key and the byte range of each block.
A lookup binary-searches the block index and reads only the blocks that can match. A large index has many
shards, each with its own blocks and block index.
"""

import gzip
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import bind
from lotline.llm.arrays import stream_rows
from lotline.llm.frames import materialize
from lotline.paths import SharedPath, atomic_output, task_file_system
from lotline.runtime import task_count_for_rows

LINES_PER_BLOCK = 1000
LINES_PER_SHARD = 100_000
# Together these cap the size of the broadcast shard manifest. They affect which shards are read, not the results.
MAX_SHARDS = 20_000
SHARD_BOUND_CHARS = 256

NO_URL_KEY = "-"

# Captures scheme, host, port, path and query. Matches any string; userinfo and fragments are ignored.
_URL = r"(?s)^(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column | str) -> Column:
    """Build a SURT-style sort key: ``http://www.Example.org:80/A?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.

    Keys contain no spaces or control characters and are never truncated. Null and blank URLs get ``NO_URL_KEY``.
    """

    def build_key(text: Column) -> Column:
        scheme, host, port, path, query = (
            F.regexp_extract(text, _URL, group) for group in range(1, 6)
        )
        host_labels = F.reverse(
            F.split(F.regexp_replace(host, r"^www[0-9]*\.(?=.*\.)|\.$", ""), r"\.")
        )
        port = F.regexp_replace(
            F.concat(scheme, F.lit(":"), port), r"^(http:80|https:443|.*:)$|^[^:]*", ""
        )
        sorted_query = F.nullif(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
        )
        base_key = F.concat(
            F.array_join(host_labels, ","),
            port,
            F.lit(")"),
            F.regexp_replace(path, "^$", "/"),
        )
        return F.when(text != "", F.concat_ws("?", base_key, sorted_query)).otherwise(
            NO_URL_KEY
        )

    return bind(
        F.regexp_replace(F.lower(F.trim(url)), r"[\x00-\x20]", "%20"), build_key
    )


def write_index(
    entries: DataFrame,
    index_dir: str,
    lines_per_block: int = LINES_PER_BLOCK,
    lines_per_shard: int = LINES_PER_SHARD,
) -> None:
    """Index single-line ``value`` strings by ``key``. ``entries`` is read more than once, so materialize it first.

    Lines are sorted by key and value, so a hot key is spread across blocks and shards. Each task attempt
    uses unique file names, and only files listed in the ``shards`` manifest belong to the index.
    """
    spark = entries.sparkSession
    root = SharedPath(spark, index_dir).uri

    def write_shard(lines: Iterator[tuple]) -> Iterator[tuple]:
        name = uuid.uuid4().hex
        block_index = []
        offset = 0
        if not (block := list(islice(lines, lines_per_block))):
            return
        first_key, last_key = block[0][0], ""
        with atomic_output(f"{root}/{name}.cdxj.gz") as stream:
            while block:
                length = stream.write(
                    gzip.compress(
                        "".join(f"{k} {v}\n" for k, v in block).encode(), 4, mtime=0
                    )
                )
                # The shortest prefix of this block's first key that is >= the previous block's last key.
                separator = block[0][0][
                    : len(commonprefix([last_key, block[0][0]])) + 1
                ]
                block_index.append(f"{separator} {offset} {length}\n")
                offset, last_key, block = (
                    offset + length,
                    block[-1][0],
                    list(islice(lines, lines_per_block)),
                )
        with atomic_output(f"{root}/{name}.idx") as stream:
            stream.write("".join(block_index).encode())
        yield name, first_key[:SHARD_BOUND_CHARS], last_key[:SHARD_BOUND_CHARS]

    num_shards = min(
        task_count_for_rows(spark, entries.count(), lines_per_shard), MAX_SHARDS
    )
    partitioned = entries.select("key", "value").repartitionByRange(
        num_shards, "key", "value"
    )
    schema = "name string, first_key string, last_key string"
    stream_rows(
        partitioned.sortWithinPartitions("key", "value"), write_shard, schema
    ).write.parquet(f"{root}/shards")


def search_index(keys: DataFrame, index_dir: str, prefix: bool = False) -> DataFrame:
    """Look up every indexed ``value`` for each distinct ``key``, by exact match or, with ``prefix``, by prefix."""
    spark = keys.sparkSession
    root = SharedPath(spark, index_dir).uri
    manifest = spark.read.parquet(f"{root}/shards").collect()
    shards = spark.sparkContext.broadcast(
        sorted((s.first_key.encode(), s.last_key.encode(), s.name) for s in manifest)
    )
    # Neither byte occurs in a key, so each lookup is a range scan over [key, key + end_sentinel).
    end_sentinel = b"\xff" if prefix else b"\x00"

    def route_to_shards(key_rows: Iterator[tuple]) -> Iterator[tuple]:
        first_keys, last_keys = (
            [shard[bound] for shard in shards.value] for bound in (0, 1)
        )
        for (key,) in key_rows:
            start, stop = (
                bisect_left(last_keys, key[:SHARD_BOUND_CHARS].encode()),
                bisect_left(first_keys, key.encode() + end_sentinel),
            )
            yield from ((shard_id, key) for shard_id in range(start, stop))

    def search_shards(requests: Iterator[tuple]) -> Iterator[tuple]:
        for shard_id, group in groupby(requests, itemgetter(0)):
            yield from _search_index_shard(
                f"{root}/{shards.value[shard_id][2]}",
                map(itemgetter(1), group),
                end_sentinel,
            )

    requests = materialize(
        stream_rows(
            keys.select("key").dropna().distinct(),
            route_to_shards,
            "shard int, key string",
        )
    )
    sorted_requests = requests.repartitionByRange(
        max(len(manifest), 1), "shard", "key"
    ).sortWithinPartitions("shard", "key")
    return stream_rows(sorted_requests, search_shards, "key string, value string")


def _search_index_shard(
    base_uri: str, lookup_keys: Iterator[str], end_sentinel: bytes
) -> Iterator[tuple[str, str]]:
    """Look up keys in one shard. Keys arrive sorted, so a one-block cache is enough to read each block about once."""
    fs, path = task_file_system(base_uri)
    with fs.open_input_stream(f"{path}.idx") as stream:
        separators, offsets, lengths = zip(
            *(line.split(b" ") for line in stream.read().split(b"\n")[:-1])
        )
    cached_block, keys, values = None, (), ()
    with fs.open_input_file(f"{path}.cdxj.gz") as data_file:
        for key in lookup_keys:
            low = key.encode()
            high = low + end_sentinel
            for block in range(
                max(bisect_left(separators, low) - 1, 0), bisect_left(separators, high)
            ):
                if block != cached_block:
                    lines = gzip.decompress(
                        data_file.read_at(int(lengths[block]), int(offsets[block]))
                    ).split(b"\n")
                    cached_block, (keys, values) = block, zip(
                        *(line.split(b" ", 1) for line in lines[:-1])
                    )
                yield from (
                    (key, value.decode())
                    for value in values[
                        bisect_left(keys, low) : bisect_left(keys, high)
                    ]
                )
