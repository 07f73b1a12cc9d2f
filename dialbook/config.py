"""Report configuration: reporting period, campaign codes and business rules."""

from __future__ import annotations

import calendar
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

OTHER_FAMILY = "other"


def month_bounds(period: str) -> tuple[date, date]:
    """Return the first and last day of a ``yyyyMM`` period."""
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", period):
        raise ValueError(f"a period is written yyyyMM, not {period!r}")
    year, month = int(period[:4]), int(period[4:])
    return date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])


def shift_period(period: str, months: int) -> str:
    """Shift a period forward by ``months``, or backward if negative."""
    first_day, _ = month_bounds(period)
    year, month = divmod(first_day.year * 12 + first_day.month - 1 + months, 12)
    return f"{year:04d}{month + 1:02d}"


def period_range(first: str, last: str) -> list[str]:
    """Return all periods from ``first`` to ``last``, inclusive."""
    if month_bounds(first) > month_bounds(last):
        raise ValueError(f"period {first} comes after {last}")
    periods = [first]
    while periods[-1] != last:
        periods.append(shift_period(periods[-1], 1))
    return periods


@dataclass(frozen=True)
class PlanFamily:
    """Plan codes that are reported together."""

    name: str
    plans: tuple[str, ...]


@dataclass(frozen=True)
class ReasonRule:
    """A case- and accent-insensitive rule that matches call dispositions to a no-sale reason.

    The disposition must contain at least one substring in ``any_of`` and all in ``all_of``. Rules
    with a ``dashboard_label`` also appear under that label in the dashboard breakdown.
    """

    name: str
    any_of: tuple[str, ...]
    all_of: tuple[str, ...] = ()
    dashboard_label: str | None = None


# The two plan families on offer; all other plans map to OTHER_FAMILY.
PLAN_FAMILIES = (
    PlanFamily("5116", ("5116", "5116_F")),
    PlanFamily("5143", ("5143", "5143_F")),
)

# Outcome tree substrings and dashboard label for each reason, in metric order.
_OFFER = "NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA"
_OPT_OUT = "CLIENTE PIDE NO VOLVER A LLAMAR"
REASON_RULES = (
    ReasonRule("no_sale", ("NO VENTA",)),
    ReasonRule(
        "offer_unattractive", (_OFFER,), dashboard_label="No atractiva la oferta"
    ),
    ReasonRule("offer_price", (f"{_OFFER}-PRECIO",), dashboard_label="Precio"),
    ReasonRule(
        "offer_internet",
        (f"{_OFFER}-INTERNET", f"{_OFFER}-PRODUCTO"),
        dashboard_label="Internet",
    ),
    ReasonRule("offer_tv", (f"{_OFFER}-TV",), dashboard_label="TV"),
    ReasonRule(
        "bad_experience", ("MALA EXPERIENCIA",), dashboard_label="Mala experiencia"
    ),
    ReasonRule("offer_voice", (f"{_OFFER}-VOZ",)),
    ReasonRule("do_not_call", (_OPT_OUT,), dashboard_label="Pide no volver a llamar"),
    ReasonRule("already_served", ("YA TIENE SERVICIO",)),
    ReasonRule(
        "locked_in_elsewhere",
        ("PERMANENCIA ACTIVA",),
        dashboard_label="Perm. con otro operador",
    ),
    ReasonRule("credit_ineligible", ("CARTERA",), dashboard_label="No Apto Cartera"),
    ReasonRule("no_coverage", ("SIN COBERTURA",)),
    ReasonRule("rejects_satellite", ("DTH",)),
    ReasonRule(
        "mintic_customer", ("MINTIC",), ("NO VENTA",), dashboard_label="Cliente Mintic"
    ),
    ReasonRule(
        "corporate_customer", ("CORPORATIVO",), dashboard_label="Cliente Corporativo"
    ),
    ReasonRule(
        "better_promotions",
        ("MEJORES PROMOCIONES",),
        dashboard_label="Mejores Promociones",
    ),
    ReasonRule("distrusts_phone_sales", ("DESCONFIA",)),
    ReasonRule("cancelled_within_90_days", ("90 DIAS",)),
)

# Business-facing display labels for the metrics, in metric order.
METRIC_LABELS = {
    "leads_delivered": "Base Entregada",
    "leads_managed": "Base Gestionada",
    "leads_contacted": "Base Contactada",
    "effective_contacts": "Contactos Efectivos",
    "non_effective_contacts": "Contactos No Efectivos",
    "no_contacts": "No Contactos",
    "households_5116": "Ventas Hogares @ 5116",
    "services_5116": "Ventas Servicios @ 5116",
    "households_5143": "Ventas Hogares @ 5143",
    "services_5143": "Ventas Servicios @ 5143",
    "households_other": "Ventas Hogares @ Otras Ptar",
    "services_other": "Ventas Servicios @ Otras Ptar",
    "sales": "Venta",
    "no_sale": "No Venta",
    "offer_unattractive": "No_Le_Parece_Atractiva_La_Oferta",
    "offer_price": "Precio",
    "offer_internet": "Internet",
    "offer_tv": "Tv",
    "bad_experience": "Mala Experiencia Con Procesos",
    "offer_voice": "Voz",
    "do_not_call": "Cliente Pide No Volver A Llamar",
    "already_served": "Ya Tiene Servicio En Misma Direccion A Nombre De Otra Persona",
    "locked_in_elsewhere": "Permanencia Activa Con Otro Operador",
    "credit_ineligible": "No Apto Cartera",
    "no_coverage": "Sin Cobertura",
    "rejects_satellite": "No Acepta DTH",
    "mintic_customer": "Cliente Mintic",
    "corporate_customer": "Cliente Corporativo",
    "better_promotions": "Mejores_Promociones",
    "distrusts_phone_sales": "Cliente Desconfia De Tramites Telefonicos",
    "cancelled_within_90_days": "Cliente Cancelo Antes De 90 Dias",
}


@dataclass(frozen=True)
class Campaign:
    """Configuration for one month of a campaign. All date bounds derive from ``period``.

    Lead lists, classified calls and the dialer each use their own campaign code.
    """

    period: str = "202607"
    lead_campaign: str = "XSELL"
    call_campaign: str = "HOME"
    dialer_campaign: str = "OUT1"
    report_label: str | None = None

    phone_length: int = 10
    min_duration_sec: int = 180
    plan_families: tuple[PlanFamily, ...] = PLAN_FAMILIES
    reason_rules: tuple[ReasonRule, ...] = REASON_RULES

    # Labels and match strings for the outcome tree.
    effective_type: str = "CONTACTOS EFECTIVOS"
    untyped_label: str = "Sin Tipificacion"
    sale_prefix: str = "VENTA"
    callback_prefix: str = "AGENDA"
    refusal_text: str = "NO VENTA"
    opt_out_text: str = _OPT_OUT

    # Placeholders that the source systems use for unknown values.
    filler_phone: str = "0000000000"
    filler_national_id: str = "9999999999"

    def __post_init__(self) -> None:
        month_bounds(self.period)
        plans = [plan for family in self.plan_families for plan in family.plans]
        reasons = [rule.name for rule in self.reason_rules]
        for kind, names in (
            ("plan", plans),
            ("family", self.family_names),
            ("reason", reasons),
        ):
            if len(set(names)) < len(names):
                raise ValueError(f"a {kind} is listed twice in {names}")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Campaign:
        """Build a campaign from parsed JSON; families and rules are lists of objects."""
        fields = dict(settings)
        for name, item_cls in (
            ("plan_families", PlanFamily),
            ("reason_rules", ReasonRule),
        ):
            if name in fields:
                fields[name] = tuple(
                    item_cls(**_lists_to_tuples(item)) for item in fields[name]
                )
        return cls(**fields)

    @property
    def first_day(self) -> date:
        return month_bounds(self.period)[0]

    @property
    def last_day(self) -> date:
        return month_bounds(self.period)[1]

    @property
    def label(self) -> str:
        """The campaign's display name in reports."""
        return self.report_label or self.lead_campaign

    @property
    def family_names(self) -> list[str]:
        return [family.name for family in self.plan_families] + [OTHER_FAMILY]


def _lists_to_tuples(item: Mapping[str, Any]) -> dict[str, Any]:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in item.items()
    }


DEFAULT_CAMPAIGN = Campaign()
