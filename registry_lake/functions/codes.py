"""Registry code tables and the decoders that turn codes into labels.

The labels are output data: they must match the published registry layout
exactly and carry no accents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_lake.functions.parsing import read_int

# Company size (porte_da_empresa).
COMPANY_SIZE: dict[int, str] = {
    0: "Nao Informado",
    1: "Micro Empresa",
    3: "Empresa de Pequeno Porte",
    5: "Demais",
}

# Head office or branch (identificador_matriz_filial).
BRANCH_TYPE: dict[int, str] = {1: "Matriz", 2: "Filial"}

# Registration status (situacao_cadastral).
REGISTRATION_STATUS: dict[int, str] = {
    1: "Nula",
    2: "Ativa",
    3: "Suspensa",
    4: "Inapta",
    8: "Baixada",
}

# Partner type (identificador_de_socio).
PARTNER_TYPE: dict[int, str] = {
    1: "Pessoa Juridica",
    2: "Pessoa Fisica",
    3: "Estrangeiro",
}

# Partner age band (faixa_etaria).
PARTNER_AGE_BAND: dict[int, str] = {
    0: "Nao se Aplica",
    1: "Entre 0 a 12 Anos",
    2: "Entre 13 a 20 Anos",
    3: "Entre 21 a 30 Anos",
    4: "Entre 31 a 40 Anos",
    5: "Entre 41 a 50 Anos",
    6: "Entre 51 a 60 Anos",
    7: "Entre 61 a 70 Anos",
    8: "Entre 71 a 80 Anos",
    9: "Mais de 80 Anos",
}

# Simplified-tax and MEI option flags (opcao_pelo_simples, opcao_pelo_mei).
YES_NO: dict[str, str] = {"S": "Sim", "N": "Nao"}

# The 27 federative units plus EX for establishments abroad.
STATES: tuple[str, ...] = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS",
    "MT", "PA", "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC",
    "SE", "SP", "TO", "EX",
)


def _label_map(mapping: Mapping) -> Column:
    pairs = []
    for code, label in mapping.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.create_map(*pairs)


def decode_int_code(col: Column | str, mapping: Mapping[int, str]) -> Column:
    """Label of a numeric code; ``01`` equals ``1``; unknown, bad or NULL -> NULL."""
    return _label_map(mapping)[read_int(col)]


def decode_flag(
    col: Column | str, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Case-sensitive, untrimmed flag decoding.

    With ``default`` set, every value that is not a listed flag (NULL
    included) gets the default; otherwise it gets NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    label = _label_map(mapping)[c]
    if default is None:
        return label
    return F.coalesce(label, F.lit(default))


def label_code(col: Column | str, mapping: Mapping) -> Column:
    """The code, as text, that a decoded label stands for; NULL for any other text."""
    return _label_map({label: str(code) for code, label in mapping.items()})[F.col(col) if isinstance(col, str) else col]
