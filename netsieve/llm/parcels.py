"""Shuffle large numbers of small integer records as a few compressed rows.

A parcel is a compressed batch of the records from one sender to one receiver. With an all-to-all
shuffle, the parcels of a large job would shrink to single records. Each sender's fan-out is
therefore bounded, and records are regrouped over multiple hops when there are more destinations.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from netsieve.llm.batches import distinct, mix64, sizes_to_offsets

PARCEL_SCHEMA = "receiver long, n_records long, records binary"


class Route(NamedTuple):
    """Shuffle plan for records of ``n_fields`` longs to about ``n_destinations`` in ``n_tasks``."""

    n_fields: int
    n_destinations: int
    max_receivers: int
    n_tasks: int

    def pack(
        self, destinations: np.ndarray, fields: list[np.ndarray], hop: int = 1
    ) -> pa.Table:
        """Serialize records into parcels for ``hop``, byte-shuffling them before compression."""
        receivers = destinations
        n_buckets = self.max_receivers**hop
        if n_buckets < self.n_destinations:
            # Salt each bucket across receivers. A content-based salt keeps retries deterministic.
            salt = int(mix64(fields[0].view(np.uint64)).sum()) % -(
                -self.n_destinations // n_buckets
            )
            buckets = mix64(destinations.view(np.uint64)).view(np.int64) % n_buckets
            receivers, fields = salt * n_buckets + buckets, [*fields, destinations]
        first_indices, parcel_ids = distinct(receivers)
        order = np.argsort(
            parcel_ids.astype(np.min_scalar_type(len(first_indices))), kind="stable"
        )
        byte_planes = (
            np.stack([field[order] for field in fields], axis=1).view(np.uint8).T
        )
        sizes = np.bincount(parcel_ids)
        codec = pa.Codec("zstd")
        payloads = [
            codec.compress(byte_planes[:, start:end].ravel(), asbytes=True)
            for start, end in pairwise(sizes_to_offsets(sizes))
        ]
        columns = [receivers[first_indices], sizes, pa.array(payloads, pa.binary())]
        return pa.table(columns, names=["receiver", "n_records", "records"])

    def delivered(self, parcels: DataFrame) -> GroupedData:
        """Shuffle packed parcels through any remaining hops and group them by destination."""
        hop = 1
        while self.max_receivers**hop < self.n_destinations:
            hop += 1
            parcels = self._by_receiver(parcels).applyInArrow(
                self._forwarder(hop), PARCEL_SCHEMA
            )
        return self._by_receiver(parcels)

    def direct(self) -> "Route":
        """Return a single-hop copy of this route, for senders that each have one destination."""
        return self._replace(max_receivers=self.n_destinations)

    def unpack(self, parcels: pa.Table) -> np.ndarray:
        """Deserialize delivered parcels into an array of shape (field, record)."""
        offsets = sizes_to_offsets(parcels["n_records"].to_numpy())
        codec = pa.Codec("zstd")
        records = np.empty((offsets[-1], 8 * self.n_fields), np.uint8)
        for (start, end), payload in zip(
            pairwise(offsets), parcels["records"], strict=True
        ):
            byte_planes = codec.decompress(payload.as_buffer(), records[start:end].size)
            records[start:end] = (
                np.frombuffer(byte_planes, np.uint8).reshape(-1, end - start).T
            )
        return records.view(np.int64).T.copy()

    def _by_receiver(self, parcels: DataFrame) -> GroupedData:
        return parcels.repartition(self.n_tasks, "receiver").groupBy("receiver")

    def _forwarder(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def forward(parcels: pa.Table) -> pa.Table:
            *fields, destinations = self._replace(n_fields=self.n_fields + 1).unpack(
                parcels
            )
            return self.pack(destinations, fields, hop)

        return forward
