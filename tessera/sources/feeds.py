"""Declared layouts for landed ``;`` text feeds, and their parsing.

Landed files arrive as rows ``(file_name, line_no, line)``.  A registry maps a
file's last path segment to its target table, its layout (fields by position,
each with a conversion) and its required keys.  Parsing is one projection:
split on every ``;`` (no quoting), map positions to fields, convert with
NULL-on-failure rules.  Nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = ";"


@dataclass(frozen=True)
class Field:
    """One positional field.  ``kind``: text, int, bigint, date, decimal(p,s).

    ``date_format`` is ``dd/MM/yyyy`` or ``yyyy-MM-dd``; ``delete`` lists
    characters removed before conversion (account prefixes).
    """

    name: str
    kind: str = "text"
    date_format: str = "dd/MM/yyyy"
    delete: str = ""


@dataclass(frozen=True)
class FeedSpec:
    """A registered feed: file name, target table, positional layout and required keys.

    ``*`` in the file name stands for any text; letters then match in either case.
    """

    feed: str
    table: str
    fields: tuple[Field, ...]
    required: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def selects(self, file_name: Column | str = "file_name") -> Column:
        """Whether a landed file belongs to this feed, by the last segment of its path."""
        name = feed_name(file_name)
        return name.ilike(self.feed.replace("_", r"\_").replace("*", "%")) if "*" in self.feed else name == self.feed


_DATE_SHAPES = {"dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
                "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}


def convert(text: Column, f: Field) -> Column:
    """Convert one landed text value; failures and empty text give NULL."""
    value = F.when(text != "", text)
    if f.delete:
        value = F.translate(value, f.delete, "")
    if f.kind == "text":
        return value
    if f.kind in ("int", "bigint"):
        return F.when(value.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(value).try_cast(f.kind))
    if f.kind == "date":
        return F.when(value.rlike(_DATE_SHAPES[f.date_format]),
                      F.try_to_date(value, f.date_format))
    if f.kind.startswith("decimal"):
        return F.when(value.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"),
                      F.trim(value).try_cast(f.kind))
    raise ValueError(f"unknown field kind {f.kind!r}")


def feed_name(file_name: Column | str = "file_name") -> Column:
    """The last ``/`` segment of a landed file's path."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(col, "/", -1)


def clean_line(line: Column | str = "line") -> Column:
    """The line without one trailing carriage return."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, r"\r\z", "")


def line_fields(lines: DataFrame) -> Column:
    """The fields of each line: as a reader that knows quotes gave them (``fields``), else cut at ``;``."""
    return F.col("fields") if "fields" in lines.columns else F.split(clean_line("line"), SEPARATOR, -1)


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their ``_fields``: header (line 1) and empty lines removed, trailing CR dropped."""
    return (lines.withColumns({"_text": clean_line("line"), "_fields": line_fields(lines)})
            .where((F.col("line_no") > 1) & (F.col("_text") != "")))


def parse_fields(parts: Column, spec: FeedSpec) -> list[Column]:
    """The converted fields of a data line, by position, named as in the layout."""
    return [convert(F.get(parts, i), f).alias(f.name) for i, f in enumerate(spec.fields)]


def parse_feed(lines: DataFrame, spec: FeedSpec, keep_file: bool = False) -> DataFrame:
    """Parsed, converted data lines of every landed file of ``spec``'s feed."""
    mine = data_lines(lines.where(spec.selects()))
    extra = [F.col("file_name")] if keep_file else []
    return mine.select(*extra, *parse_fields(F.col("_fields"), spec))


def any_required_null(spec: FeedSpec) -> Column:
    """True when any required key of the layout is NULL."""
    cols = [F.col(k).isNull() for k in spec.required]
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def gated(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """All parsed rows when no required key is NULL on any of them, else none.

    The gate is a scalar subquery over the same rows, so the whole load is one
    lazy plan; no row reaches the driver.
    """
    if not spec.required:
        return parsed
    failures = parsed.select(F.count_if(any_required_null(spec)))
    return parsed.where(failures.scalar() == 0)


# The registered feeds, their target tables, layouts and required keys.
INVOICES = FeedSpec("feed_invoices.txt", "invoices", (
    Field("sk_cliente", "bigint"), Field("num_cpf", "bigint"), Field("sk_fatura_ccred", "bigint"),
    Field("cod_fatura_ccred_so", "bigint"),
    Field("num_conta_cartao_credito", "bigint", delete="A"),
    Field("dat_vencto_fatura_ccred", "date", date_format="yyyy-MM-dd"),
    Field("val_sld_ant_fatura", "decimal(15,2)"), Field("val_sld_atual_fatura", "decimal(15,2)"),
    Field("val_pagamento", "decimal(15,2)"), Field("val_lim_cred_band", "bigint"),
    Field("val_limite_parcelado", "bigint"),
), ("sk_cliente", "num_cpf", "cod_fatura_ccred_so", "num_conta_cartao_credito"))

PAYMENTS = FeedSpec("feed_payments.txt", "invoice_payments", (
    Field("dat_dia_pagto", "date"), Field("sk_cliente", "bigint"),
    Field("num_conta_cartao_credito", "bigint", delete="A"),
    Field("cod_fatura_ccred_so", "bigint"), Field("val_pagto", "decimal(14,2)"),
    Field("sk_produto_cartao_credito"), Field("num_cpf", "bigint"),
), ("sk_cliente", "num_conta_cartao_credito", "cod_fatura_ccred_so"))

CARDHOLDERS = FeedSpec("feed_cardholders.txt", "cardholders", (
    Field("sk_cliente", "bigint"), Field("num_cpf", "bigint"),
    Field("num_conta_cartao_credito", "bigint"), Field("situacao_cartao"), Field("loja_cadastro"),
    Field("data_cadastro", "date"), Field("dt_cancelamento", "date"),
    Field("motivo_cancelamento"), Field("cod_tipo_cartao"), Field("tipo_cartao"),
    Field("dat_primeira_ativacao", "date"), Field("qtd_adicionais", "bigint"),
), ("sk_cliente", "num_cpf", "num_conta_cartao_credito"))

INSURANCE = FeedSpec("feed_insurance.txt", "insurance_tickets", (
    Field("num_bilhete", "bigint"), Field("cpf", "bigint"), Field("cod_produto", "bigint"),
    Field("desc_produto"), Field("dt_adesao", "date"), Field("dt_cancelamento", "date"),
    Field("valor_produto"), Field("origem"),
), ("cpf",))

LOANS = FeedSpec("feed_loans.txt", "loans", (
    Field("sk_cliente", "bigint"), Field("dat_dia_emprestimo", "date"),
    Field("sk_contrato", "bigint"), Field("cod_plano", "bigint"),
    Field("val_emprestimo", "decimal(14,2)"), Field("origem"),
), ("sk_cliente",))

REGISTRY: dict[str, FeedSpec] = {s.feed: s for s in (CARDHOLDERS, INVOICES, PAYMENTS, INSURANCE, LOANS)}
