"""String constants for voting machine logs, registry extracts and published archives."""

# Character encoding of log files and registry extracts.
ENCODING = "ISO-8859-1"

# The voting application and the three messages it logs for each voter.
VOTING_PROGRAM = "VOTA"
WAITING_MESSAGE = "Aguardando digitação do título"
ENABLED_MESSAGE = "Eleitor foi habilitado"
COUNTED_MESSAGE = "O voto do eleitor foi computado"

# Maps each output column to the prefix of the log header line that populates it.
HEADER_PREFIXES = {
    "turno": "Turno da UE:",
    "mod_urna": "Identificação do Modelo de Urna:",
    "municipio": "Município:",
    "zona": "Zona Eleitoral:",
    "local_votacao": "Local de Votação:",
    "secao": "Seção Eleitoral:",
}
HEADERS = tuple(HEADER_PREFIXES)

# Per job: the file name template for its state archives and the suffix of the members it reads.
ARCHIVE_NAME_TEMPLATES = {
    "logs": "bu_imgbu_logjez_rdv_vscmr_{year}_{turn}t_{state}.zip",
    "registry": "CESP_{turn}t_{state}_{stamp}.zip",
}
MEMBER_SUFFIX_BY_JOB = {"logs": "jez", "registry": "csv"}
JOB_NAMES = tuple(ARCHIVE_NAME_TEMPLATES)

# Log file extension and name of the current log inside a machine archive.
LOG_SUFFIX = ".dat"
MAIN_LOG_NAME = "logd.dat"

# Matches the year, election round and state in a log archive name, e.g. 2024_2t_CE.
FOLDER_PATTERN = "[0-9]{4}_[0-9]t_[A-Z]{2}"

# Matches a run's election round (one digit) and publication timestamp (ddMMyyyyHHmm).
TURN_DATE_PATTERN = "[0-9]_[0-9]{12}"

# Codes of the federative units in alphabetical order; ZZ stands for voters abroad.
STATES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO ZZ".split()
)
