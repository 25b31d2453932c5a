"""Word lists for invented Brazilian Portuguese values.

Values only need the right kind and width; these lists are the library's own.
"""

# Given names.
GIVEN_NAMES = [
    "Ana", "Beatriz", "Bruna", "Camila", "Carla", "Clara", "Daniela", "Eduarda", "Fernanda", "Gabriela",
    "Helena", "Isabela", "Júlia", "Larissa", "Letícia", "Luana", "Mariana", "Natália", "Patrícia", "Rafaela",
    "Renata", "Sofia", "Tatiane", "Vitória", "Yasmin", "André", "Antônio", "Bruno", "Caio", "Carlos",
    "Daniel", "Diego", "Eduardo", "Felipe", "Fernando", "Gabriel", "Gustavo", "Henrique", "Igor", "João",
    "José", "Lucas", "Luiz", "Marcelo", "Mateus", "Otávio", "Paulo", "Pedro", "Rafael", "Rodrigo",
    "Samuel", "Thiago", "Vinícius", "Wesley",
]

# Family names, also used for company names.
SURNAMES = [
    "Almeida", "Alves", "Araújo", "Barbosa", "Barros", "Batista", "Cardoso", "Carvalho", "Castro", "Correia",
    "Costa", "Cunha", "Dias", "Duarte", "Fernandes", "Ferreira", "Freitas", "Gomes", "Gonçalves", "Lima",
    "Lopes", "Machado", "Marques", "Martins", "Melo", "Mendes", "Monteiro", "Moraes", "Moreira", "Nascimento",
    "Nogueira", "Oliveira", "Pereira", "Pinto", "Ramos", "Ribeiro", "Rocha", "Rodrigues", "Santos", "Silva",
    "Souza", "Teixeira", "Vieira", "Xavier",
]

# Business words and legal suffixes for company names.
BUSINESS_WORDS = ["Comércio", "Varejo", "Distribuidora", "Atacado", "Magazine", "Empório", "Mercado", "Lojas"]
LEGAL_SUFFIXES = ["Ltda.", "S.A.", "EIRELI", "ME", "e Filhos"]

# Parts of invented city names.
CITY_PREFIXES = ["São", "Santa", "Santo", "Vila", "Porto", "Campo", "Serra", "Rio", "Nova", "Bom"]
CITY_NOUNS = ["Esperança", "Alegre", "Formosa", "Verde", "Bonita", "Azul", "Grande", "Clara", "Feliz", "Aurora", "Jardim", "Horizonte"]
CITY_SUFFIXES = ["", "", "do Sul", "do Norte", "da Serra", "do Oeste", "da Mata", "das Flores"]

# Reserved example domains for invented email addresses.
EMAIL_DOMAINS = ["example.com", "example.net", "example.org"]

# Brazilian telephone area codes.
AREA_CODES = [
    "11", "12", "13", "14", "15", "16", "17", "18", "19", "21", "22", "24", "27", "28", "31", "32", "33", "34",
    "35", "37", "38", "41", "42", "43", "44", "45", "46", "47", "48", "49", "51", "53", "54", "55", "61", "62",
    "63", "64", "65", "66", "67", "68", "69", "71", "73", "74", "75", "77", "79", "81", "82", "83", "84", "85",
    "86", "87", "88", "89", "91", "92", "93", "94", "95", "96", "97", "98", "99",
]

# The 27 Brazilian federative-unit codes.
STATE_CODES = [
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
]

# Generated order statuses and their integer weights (0.8, 0.1, 0.1).
STATUS_CHOICES = [("pago", 8), ("cancelado", 1), ("pendente", 1)]
