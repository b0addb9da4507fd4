"""AES-256-GCM column encryption that keeps the key out of query plans and logs."""

from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_BYTES = 32


@dataclass(frozen=True)
class Key:
    """An encryption key and the version number that encrypted rows use to reference it."""

    version: int
    secret: bytes = field(repr=False)

    def __post_init__(self):
        if len(self.secret) != KEY_BYTES:
            raise ValueError(f"a key has {KEY_BYTES} bytes, not {len(self.secret)}")

    @classmethod
    def read(cls, path: str) -> "Key":
        """Read a key from a local file in the format ``<version>:<hex secret>``."""
        version, _, secret = Path(path).read_text().rpartition(":")
        return cls(int(version), bytes.fromhex(secret))

    def seal(self, spark: SparkSession, text: Column, owner: Column) -> Column:
        """Encrypt ``text``, returning a 12-byte nonce, ciphertext and 16-byte tag as lowercase hex.

        ``owner`` is the additional authenticated data (AAD), so a value cannot be reused in another
        owner's row. Nonces are random, which is safe for 2^32 values per key. A counter would
        repeat whenever a load is retried or a second output directory uses the same key.
        """
        encrypted = F.aes_encrypt(
            text, self._column(spark), F.lit("GCM"), aad=owner.cast("string")
        )
        return F.lower(F.hex(encrypted))

    def unseal(self, spark: SparkSession, encrypted: Column, owner: Column) -> Column:
        """Decrypt a value. Return null if the key or owner is wrong, or the value was altered."""
        secret = self._column(spark)
        aad = owner.cast("string")
        return F.try_aes_decrypt(
            F.unhex(encrypted), secret, F.lit("GCM"), aad=aad
        ).cast("string")

    def _column(self, spark: SparkSession) -> Column:
        """Return the secret as a scalar subquery over a one-row, in-memory table.

        A literal would appear in query plans, and ``createDataFrame`` would write it to a file.
        """
        row = spark._jvm.java.util.Collections.singletonList(bytearray(self.secret))
        encoder = spark._jvm.org.apache.spark.sql.Encoders.BINARY()
        return DataFrame(
            spark._jsparkSession.createDataset(row, encoder).toDF(), spark
        ).scalar()
