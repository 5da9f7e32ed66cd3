"""Code tables that the warehouse decodes into display labels.

The labels are Portuguese because the dashboard that reads the marts is.
Matching is exact and case-sensitive; anything unlisted falls back to the
default given with each table.
"""

UNKNOWN = "Desconhecido"
NO_CARD = "Outro"
NO_VALUE = "-"

# Order status code -> label.
ORDER_STATUS = {
    1: "Em Processo",
    2: "Aprovado",
    3: "Em espera",
    4: "Rejeitado",
    5: "Entregue",
    6: "Cancelado",
}

# Person type code -> label.
PERSON_TYPE = {
    "EM": "Empregado",
    "IN": "Cliente Individual",
    "SC": "Contato da loja",
    "SP": "Vendedor",
    "VC": "Contato de fornecedor",
    "GC": "Contato geral",
}

# Sales reason name -> label ("Television Advertisement" with one space).
SALES_REASON = {
    "Price": "Preço",
    "On Promotion": "Promoção",
    "Manufacturer": "Fabricante",
    "Review": "Avaliação",
    "Quality": "Qualidade",
    "Television Advertisement": "Anúncio de Televisão",
    "Other": "Outro",
}

# Employee marital status and gender; unlisted values become NULL.
MARITAL_STATUS = {"S": "Solteiro", "M": "Casado"}
GENDER = {"M": "Masculino", "F": "Feminino"}
