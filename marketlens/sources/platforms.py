"""The platform directory: which contract belongs to which platform and role.

``platform_contracts`` is a configuration table of a few rows per platform
(exchanges, vaults, the collateral token, wallet factories).  It is read
once, behind a hard row bound, and turned into literal predicates and
``CASE`` expressions.  That keeps platform tagging inside whole-stage code
generation with no join at all, and lets contract filters reach the Parquet
scans of the large event tables as pushed-down ``IN`` filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A directory larger than this is not configuration any more; refuse to
# inline it into query plans.
MAX_DIRECTORY_ROWS = 10_000


@dataclass(frozen=True)
class Contract:
    platform: str
    role: str
    address: bytes
    label: str | None
    event_topic: bytes | None


class PlatformDirectory:
    """Contracts of every platform, by role."""

    def __init__(self, contracts: list[Contract]):
        self.contracts = list(contracts)

    @classmethod
    def from_frame(cls, df: DataFrame, max_rows: int = MAX_DIRECTORY_ROWS) -> "PlatformDirectory":
        rows = (df.select("platform", "role", "contract_address", "label", "event_topic")
                .where(F.col("contract_address").isNotNull())
                .limit(max_rows + 1).collect())
        if len(rows) > max_rows:
            raise ValueError(f"platform directory has more than {max_rows} rows")
        seen = set()
        contracts = []
        for r in rows:
            item = Contract(r.platform, r.role, bytes(r.contract_address), r.label,
                            bytes(r.event_topic) if r.event_topic is not None else None)
            if item not in seen:
                seen.add(item)
                contracts.append(item)
        contracts.sort(key=lambda c: (c.platform or "", c.role or "", c.address))
        return cls(contracts)

    # -- lookups -------------------------------------------------------------
    def platforms(self) -> list[str]:
        return sorted({c.platform for c in self.contracts})

    def addresses(self, role: str, platforms=None) -> list[bytes]:
        wanted = None if platforms is None else set(_as_list(platforms))
        return sorted({c.address for c in self.contracts
                       if c.role == role and (wanted is None or c.platform in wanted)})

    def by_role(self, role: str, platforms=None) -> list[Contract]:
        wanted = None if platforms is None else set(_as_list(platforms))
        return [c for c in self.contracts if c.role == role and (wanted is None or c.platform in wanted)]

    def one(self, role: str, platform: str | None = None) -> Contract:
        found = {c.address: c for c in self.by_role(role, platform)}
        if len(found) != 1:
            raise ValueError(f"expected one {role} contract for {platform or 'all platforms'}, found {len(found)}")
        return next(iter(found.values()))

    def collateral(self) -> bytes:
        """The collateral token shared by the platforms."""
        return self.one("collateral").address

    def all_addresses(self) -> list[bytes]:
        return sorted({c.address for c in self.contracts})

    # -- expressions ---------------------------------------------------------
    def is_role(self, col, role: str, platforms=None) -> Column:
        """``col IN (<addresses of role>)``; pushed into Parquet scans."""
        addrs = self.addresses(role, platforms)
        c = F.col(col) if isinstance(col, str) else col
        if not addrs:
            return F.lit(False)
        return c.isin(*addrs)

    def platforms_of(self, col, role: str = "exchange", platforms=None) -> Column:
        """Array of the platforms owning the contract in ``col`` among contracts of ``role``.

        NULL when no platform owns it.  A contract listed under several
        platforms belongs to each of them, as in a join with the directory.
        """
        c = F.col(col) if isinstance(col, str) else col
        owners: dict[bytes, list[str]] = {}
        for contract in self.by_role(role, platforms):
            owners.setdefault(contract.address, [])
            if contract.platform not in owners[contract.address]:
                owners[contract.address].append(contract.platform)
        expr = None
        for address, names in sorted(owners.items()):
            value = F.array(*[F.lit(n) for n in sorted(names)])
            cond = c == F.lit(address)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return F.lit(None).cast("array<string>") if expr is None else expr

    def platform_of(self, col, role: str = "exchange", platforms=None) -> Column:
        """The (first) platform owning the contract in ``col``; NULL if none."""
        return self.platforms_of(col, role, platforms).getItem(0)

    def with_platform(self, df: DataFrame, col: str, role: str = "exchange", platforms=None,
                      keep_unknown: bool = False, out: str = "platform") -> DataFrame:
        """Tag each row with the platform owning ``col``: one row per owning platform.

        Rows of unknown contracts are dropped, or kept with a NULL platform
        when ``keep_unknown`` is set.  This is a lookup join against the
        directory, planned as a literal expression with no shuffle.
        """
        owners = self.platforms_of(col, role, platforms)
        exploded = F.explode_outer(owners) if keep_unknown else F.explode(owners)
        return df.select("*", exploded.alias(out))

    def with_first_platform(self, df: DataFrame, col: str, role: str = "exchange", out: str = "platform") -> DataFrame:
        """Tag each row with one platform, the first by name that owns ``col``; rows of unknown contracts are dropped."""
        return df.withColumn(out, self.platform_of(col, role)).where(F.col(out).isNotNull())


def _as_list(x):
    return [x] if isinstance(x, str) else list(x)
