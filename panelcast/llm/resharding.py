"""Move the rows of a file-backed table into shards of equal bytes, moving as few bytes as possible.

The largest old files stay as the new shards. A minimum-cost flow from old file
sizes to new capacities says how many bytes each file sends where (staying is
free, moving costs one per byte). Each transfer becomes a contiguous run of
rows of its file, so rows find their shard by file and row number: the texts
are never shuffled, and only files that give or receive rows are rewritten.

Edge cases: a null text counts as empty; an empty table gives no shards' rows;
repeated rows are rows of their own; a column of the table named like one that
is added keeps its name and the added one takes the next free name.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.corpus import free_name, read_corpus, whole_text
from panelcast.session import job_dir

MAX_BLOCKS = 50_000  # block sizes that reach the driver, whatever the table's size
NEAR_CUT = 200  # rows around each cut that may change sides to even out the shards


def row_bytes(text: Column) -> Column:
    """Size of a row: UTF-8 bytes of its text plus one."""
    return F.octet_length(whole_text(text)).cast("long") + 1


def min_cost_flow(supply: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """Send all supply to the capacities; bytes from i to i are free, others cost one each.

    Successive shortest augmenting paths. Returns the amount by (from, to).
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = list(supply), list(capacity)
    for start in range(len(supply)):
        while left[start]:
            # Shortest path over files (i) and shards (~j); undoing a transfer returns its cost.
            best, came, queue = {start: 0}, {}, [(0, start)]
            while queue:
                d, node = heapq.heappop(queue)
                if d > best[node]:
                    continue
                if node >= 0:
                    steps = ((~j, int(j != node)) for j in range(len(room)))
                else:
                    steps = ((i, -int(i != ~node)) for i in range(len(left)) if flow.get((i, ~node)))
                for to, cost in steps:
                    if d + cost < best.get(to, 1 << 60):
                        best[to], came[to] = d + cost, node
                        heapq.heappush(queue, (d + cost, to))
            end = min((n for n in best if n < 0 and room[~n]), key=lambda n: (best[n], ~n))
            path, node = [], end
            while node != start:
                path.append((came[node], node))
                node = came[node]
            amount = min([left[start], room[~end], *(flow[b, ~a] for a, b in path if a < 0)])
            for a, b in path:
                if a >= 0:
                    flow[a, ~b] += amount
                else:
                    flow[b, ~a] -= amount
            left[start] -= amount
            room[~end] -= amount
    return {k: v for k, v in flow.items() if v}


def _even_out(load: list[int], capacity: list[int], rows: dict[tuple[int, int], list[int]]) -> None:
    """Let single rows near the cuts change shard until no change brings the sizes closer.

    ``rows`` maps (file, row number) to [shard, size] and is changed in place.
    """
    of_shard: dict[int, set] = defaultdict(set)
    for key, (shard, _) in rows.items():
        of_shard[shard].add(key)
    for _ in range(8 * len(capacity)):
        over = [a - b for a, b in zip(load, capacity)]
        high = max((s for s in of_shard if of_shard[s]), key=lambda s: over[s], default=None)
        low = min(range(len(over)), key=lambda s: over[s])
        if high is None or over[high] - over[low] < 2:
            return
        gap = over[high] - over[low]
        key = min(of_shard[high], key=lambda k: (abs(2 * rows[k][1] - gap), k))
        size = rows[key][1]
        if size >= gap:
            return
        of_shard[high].remove(key)
        of_shard[low].add(key)
        rows[key][0] = low
        load[high] -= size
        load[low] += size


def plan_shards(rows: DataFrame, n_shards: int) -> list[tuple[str, int, int, int, int]]:
    """Runs of rows (file, first row, last row, shard, first slot) that give equal shards.

    ``rows`` has the columns file, row (number in its file) and size.
    """
    files = rows.groupBy("file").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    if not files:
        return []
    files.sort(key=lambda r: (-r["size"], r["file"]))
    number = {r["file"]: i for i, r in enumerate(files)}
    total = sum(r["size"] for r in files)
    capacity = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    flow = min_cost_flow([r["size"] for r in files], capacity)

    block_rows = max(256, -(-sum(r["n"] for r in files) // MAX_BLOCKS))
    block = F.floor(F.col("row") / block_rows)
    blocks = sorted(rows.groupBy("file", block.alias("block")).agg(F.sum("size").alias("size")).collect())
    before: dict[str, int] = defaultdict(int)
    starts = defaultdict(list)
    for b in blocks:
        starts[b["file"]].append((before[b["file"]], b["block"]))
        before[b["file"]] += b["size"]

    # Byte positions at which a file goes on to its next destination, and their blocks.
    order = {f: sorted(j for i2, j in flow if i2 == i) for f, i in number.items()}
    cuts = []
    for f, i in number.items():
        at = 0
        for j in order[f][:-1]:
            at += flow[i, j]
            start, b = max(x for x in starts[f] if x[0] < at)
            cuts.append((f, b, at, start))
    near = defaultdict(dict)
    if cuts:
        spark = rows.sparkSession
        wanted = spark.createDataFrame(cuts, "file string, block long, cut long, before long")
        in_block = Window.partitionBy("file", "cut").orderBy("row")
        by_distance = Window.partitionBy("file", "cut").orderBy(F.abs(F.col("end") - F.col("cut")), "row")
        found = (rows.withColumn("block", block).join(F.broadcast(wanted), ["file", "block"])
                 .withColumn("end", F.col("before") + F.sum("size").over(in_block))
                 .withColumn("rank", F.row_number().over(by_distance)).filter(F.col("rank") <= NEAR_CUT))
        for r in found.select("file", "cut", "row", "size", "end").collect():
            near[r["file"], r["cut"]][r["row"]] = (r["size"], r["end"])

    # A row belongs to the side of the cut that holds its middle byte.
    runs, load, loose = [], [0] * n_shards, {}
    for r in files:
        f, i = r["file"], number[r["file"]]
        first = at = byte = 0
        for j in order[f][:-1]:
            at += flow[i, j]
            here = near[f, at]
            inside = [k for k, (size, end) in here.items() if 2 * end - size <= 2 * at]
            last = max(inside, default=min(here) - 1)
            end = here[last][1] if last in here else here[last + 1][1] - here[last + 1][0]
            runs.append((f, first, last, j))
            load[j] += end - byte
            first, byte = last + 1, end
        runs.append((f, first, r["n"] - 1, order[f][-1]))
        load[order[f][-1]] += r["size"] - byte
    for (f, _), here in near.items():
        for row, (size, _) in here.items():
            shard = next(j for g, a, b, j in runs if g == f and a <= row <= b)
            loose[f, row] = [shard, size]
    home = {k: v[0] for k, v in loose.items()}
    _even_out(load, capacity, loose)

    moved = defaultdict(list)
    for (f, row), (shard, _) in loose.items():
        if shard != home[f, row]:
            moved[f].append((row, shard))
    out, slots = [], [0] * n_shards
    for f, a, b, j in runs:
        parts = []
        for row, shard in sorted(x for x in moved[f] if a <= x[0] <= b):
            parts += [(a, row - 1, j), (row, row, shard)]
            a = row + 1
        for x, y, shard in [*parts, (a, b, j)]:
            if x <= y:
                out.append((f, x, y, shard, slots[shard]))
                slots[shard] += y - x + 1
    return out


def reshard(spark: SparkSession, table: str, out_dir: str, n_shards: int = 16,
            text: str = "text") -> DataFrame:
    """Spread the Parquet table at ``table`` over ``n_shards`` shards of near-equal bytes.

    Writes the changed shards to ``out_dir`` as ``shard=<number>`` folders and
    returns all rows with their shard and their slot, gapless from 0 in each shard.
    """
    source = spark.read.parquet(table)
    file, row, shard, slot, place = (free_name(source.columns, c) for c in ("file", "row", "shard", "slot", "place"))
    meta = source.metadataColumn("_metadata")
    size = row_bytes(source[text])
    runs = plan_shards(source.select(meta["file_path"].alias("file"), meta["row_index"].alias("row"),
                                     size.alias("size")), n_shards)
    files_of, shards_of = defaultdict(set), defaultdict(set)
    for f, _, _, s, _ in runs:
        files_of[s].add(f)
        shards_of[f].add(s)
    same = [f for f in shards_of if len(shards_of[f]) == 1 and len(files_of[next(iter(shards_of[f]))]) == 1]

    places = spark.createDataFrame(runs, "file string, first long, last long, shard int, slot long").select(F.struct("*").alias(place))
    run = places[place]
    placed = (source.select("*", meta["file_path"].alias(file), meta["row_index"].alias(row))
              .join(F.broadcast(places), (F.col(file) == run["file"]) & F.col(row).between(run["first"], run["last"]))
              .select(*(F.col(file), *(source[c] for c in source.columns)), run["shard"].alias(shard),
                      (run["slot"] + F.col(row) - run["first"]).alias(slot)))
    kept = F.col(file).isin(same) if same else F.lit(False)
    placed.filter(~kept).drop(file).write.partitionBy(shard).parquet(out_dir)
    schema = placed.drop(file).schema
    written = spark.read.schema(schema).parquet(out_dir)
    return written.unionByName(placed.filter(kept).drop(file)) if same else written


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into 16 shards of near-equal bytes and list where each row went."""
    rows = reshard(spark, f"{data_dir.rstrip('/')}/documents.parquet", job_dir(spark, "reshard"))
    shard, slot = (free_name(read_corpus(spark, data_dir).columns, c) for c in ("shard", "slot"))
    return rows.select(
        "doc_id", row_bytes(F.col("text")).alias("size"),
        F.crc32(F.encode(whole_text(F.col("text")), "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col(shard).alias("shard"), F.col(slot).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
