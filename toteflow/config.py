"""Default warehouse business rules. Operators accept overrides as arguments."""

from dataclasses import dataclass
from decimal import Decimal

DEFAULT_WAREHOUSE = "FC01"
REPORT_DAYS = 7

# Packing uses integer grams and ticks of 0.0000001 m³, matching the precision of the stored decimals.
GRAMS_PER_KG = 1_000
TICKS_PER_M3 = 10_000_000


@dataclass(frozen=True)
class ToteSpec:
    """Weight and volume limits for a tote size, and the master data column holding its unit capacity."""

    max_weight_kg: Decimal
    max_volume_m3: Decimal
    capacity_column: str

    @property
    def max_grams(self) -> int:
        return int(self.max_weight_kg * GRAMS_PER_KG)

    @property
    def max_ticks(self) -> int:
        return int(self.max_volume_m3 * TICKS_PER_M3)


SMALL_TOTE = ToteSpec(Decimal("22"), Decimal("0.035"), "units_per_small")
LARGE_TOTE = ToteSpec(Decimal("22"), Decimal("0.062"), "units_per_large")


def get_tote_spec(size: str) -> ToteSpec:
    """Return the small tote spec for size ``"1"`` and the large tote spec for any other size."""
    return SMALL_TOTE if size == "1" else LARGE_TOTE


@dataclass(frozen=True)
class OrderRules:
    """Rules for detecting header records and restricting products by store type."""

    header_marker: str = "DELIVERY_DATE"
    restricted_store_type: str = "On Shelf"
    restricted_code_prefix: str = "18"


@dataclass(frozen=True)
class ClassRules:
    """Rules and report labels for classifying shipped totes as small, large or loose ("outside")."""

    tare_kg: Decimal = Decimal("3.1")
    loose_suffix: str = "1"
    large_channels: tuple[str, ...] = ("CDC KK", "CDC NR")
    large_route_prefixes: tuple[str, ...] = ("7", "9", "17")
    small_volume_m3: Decimal = SMALL_TOTE.max_volume_m3
    small_label: str = "ลังเล็ก"
    large_label: str = "ลังใหญ่"
    outside_label: str = "สินค้านอกลัง"


@dataclass(frozen=True)
class TruckSpec:
    """Capacity limits for a single truck."""

    payload_kg: Decimal = Decimal("750")
    max_totes: int = 80


@dataclass(frozen=True)
class CatalogRules:
    """Length limits and fallback images for catalog entries."""

    max_text_length: int = 100
    max_url_length: int = 255
    default_image: str = "https://img.example/default.jpg"
    placeholder_image: str = "https://img.example/placeholder.png"


ORDER_RULES = OrderRules()
CLASS_RULES = ClassRules()
TRUCK = TruckSpec()
CATALOG_RULES = CatalogRules()
