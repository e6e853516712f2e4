"""DuckDB expressions and common table expressions (CTEs) shared by the ``*_sql`` modules.

These are implemented independently of the Spark code so they do not inherit its bugs.
"""

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]|[0-9])"
_ADDRESS = rf"{_OCTET}(\.{_OCTET}){{3}}"

# The first and last address of each private range.
_PRIVATE_RANGES = [
    ("0.0.0.0", "0.255.255.255"),
    ("10.0.0.0", "10.255.255.255"),
    ("127.0.0.0", "127.255.255.255"),
    ("169.254.0.0", "169.254.255.255"),
    ("172.16.0.0", "172.31.255.255"),
    ("192.0.0.0", "192.0.0.8"),
    ("192.0.0.11", "192.0.0.255"),
    ("192.0.2.0", "192.0.2.255"),
    ("192.168.0.0", "192.168.255.255"),
    ("198.18.0.0", "198.19.255.255"),
    ("198.51.100.0", "198.51.100.255"),
    ("203.0.113.0", "203.0.113.255"),
    ("240.0.0.0", "255.255.255.255"),
]


def number(expr: str) -> str:
    """Convert an IPv4 address to an integer, or null if invalid."""
    octets = [
        f"TRY_CAST(split_part({expr}, '.', {4 - n}) AS UTINYINT)::BIGINT * {256**n}"
        for n in range(4)
    ]
    return f"(CASE WHEN regexp_full_match({expr}, '{_ADDRESS}') THEN {' + '.join(octets)} END)"


def to_dotted_quad(expr: str) -> str:
    """Format an integer as a dotted-quad IPv4 address."""
    return (
        "("
        + " || '.' || ".join(f"(({expr}) // {256**n} % 256)" for n in (3, 2, 1, 0))
        + ")"
    )


def id_to_number(expr: str) -> str:
    """Convert an OSPF area or router ID to an integer, or null if invalid."""
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9]+')
        THEN TRY_CAST({expr} AS UINTEGER)::BIGINT ELSE {number(expr)} END)"""


def block_size(length: str) -> str:
    """Compute the number of addresses in a subnet with the given prefix length."""
    return f"(1::BIGINT << (32 - {length}))"


def cidr_length(expr: str) -> str:
    """Extract the prefix length of a CIDR, or null if invalid."""
    return f"""(CASE WHEN regexp_full_match({expr}, '{_ADDRESS}/(3[0-2]|[12][0-9]|[0-9])')
        THEN TRY_CAST(split_part({expr}, '/', 2) AS INT) END)"""


def cidr_address(expr: str) -> str:
    """Extract the address of a CIDR as an integer, or null if invalid."""
    address = f"split_part({expr}, '/', 1)"
    return f"(CASE WHEN {cidr_length(expr)} IS NOT NULL THEN {number(address)} END)"


def network_address(address: str, length: str) -> str:
    """Compute the network address by clearing the host bits."""
    return f"({address} // {block_size(length)} * {block_size(length)})"


def cidr_base(expr: str) -> str:
    """Compute the network address of a CIDR as an integer, or null if invalid."""
    return network_address(cidr_address(expr), cidr_length(expr))


def cidr(base: str, length: str) -> str:
    """Format an integer address and prefix length in CIDR notation."""
    return f"({to_dotted_quad(base)} || '/' || {length})"


def mask_length(expr: str) -> str:
    """Convert a netmask to a prefix length, or null if invalid."""
    return f"(list_position({[2**32 - 2 ** (32 - n) for n in range(33)]}, {number(expr)}) - 1)"


def _between(address: str, first: str, last: str) -> str:
    octets = f"TRY_CAST(string_split({address}, '.') AS INT[])"
    return (
        f"{octets} BETWEEN [{first.replace('.', ',')}] AND [{last.replace('.', ',')}]"
    )


def is_private(address: str) -> str:
    """Check whether a valid IPv4 address string is in a private range."""
    return (
        "("
        + " OR ".join(_between(address, *bounds) for bounds in _PRIVATE_RANGES)
        + ")"
    )


_PRIMARY = "split_part(primary_address, '/', 1)"
IS_PUBLIC = f"""({cidr_length("primary_address")} IS NOT NULL AND NOT {is_private(_PRIMARY)}
    AND NOT {_between(_PRIMARY, "100.64.0.0", "100.127.255.255")})"""

INTERFACE_TYPE = """coalesce(nullif(regexp_extract(interface,
    '^(Loopback|FastEthernet|GigabitEthernet|TenGigabitEthernet|Tunnel)'), ''), 'other')"""


def is_subnet_of(supernet: str) -> str:
    """Check whether ``supernet`` contains the subnet in the ``base`` and ``length`` columns."""
    return f"""coalesce(base >= {cidr_base(supernet)} AND base + {block_size("length")}
        <= {cidr_base(supernet)} + {block_size(cidr_length(supernet))}, false)"""


IN_LOOPBACK_SUPERNET = is_subnet_of("'172.16.0.0/16'")

READINGS = f"""
readings AS (
    SELECT *, coalesce(active AND admin_up, false) AS is_up,
        coalesce(admin_up AND NOT active, false) AS is_down,
        coalesce(len(all_prefixes), 0) AS n_prefixes,
        {cidr_base("primary_network")} AS base, {cidr_length("primary_network")} AS length
    FROM (SELECT DISTINCT * FROM interface_readings)
)"""

CURRENT_STATE = f"""{READINGS},
state AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY network, host, interface ORDER BY polled_at DESC, reading_id DESC) = 1
)"""

VALID_POLICIES = f"""
policies AS (
    SELECT * FROM address_policies
    WHERE prefix IS NOT NULL AND {cidr_base("supernet")} = {cidr_address("supernet")}
)"""


def unnest_cte(name: str, list_expr: str, source: str = "device_intent") -> str:
    """Build CTE ``name`` that unnests a list into network, host, element ``it`` and index ``pos``."""
    return f"""{name} AS (
        SELECT network, host, unnest({list_expr}) AS it,
            (generate_subscripts({list_expr}, 1) - 1)::INT AS pos
        FROM {source})"""


def text_lines_cte(name: str, source: str, key: str) -> str:
    """Build CTE ``name`` with each line of ``text``, its ``words`` and its block header ``head``."""
    return f"""{name} AS (
        SELECT *, last_value(CASE WHEN NOT indented THEN words END IGNORE NULLS)
            OVER (PARTITION BY {key} ORDER BY pos) AS head
        FROM (
            SELECT *, starts_with(line, ' ') AS indented,
                list_filter(string_split(line, ' '), lambda word: word <> '') AS words
            FROM (
                SELECT {key}, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos
                FROM (
                    SELECT {key},
                        string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10)) AS parts
                    FROM {source}))))"""


CONFIG_FILES = rf"""{text_lines_cte("lines", "config_files", "config_id")},
files AS (
    SELECT *, lower(coalesce(declared, regexp_replace(file_name, '\.[^.]*$', ''))) AS host
    FROM config_files LEFT JOIN (
        SELECT config_id, arg_max(words[2], pos) AS declared FROM lines
        WHERE NOT indented AND len(words) = 2 AND words[1] = 'hostname' GROUP BY config_id
    ) USING (config_id)
),
stored AS (
    SELECT * FROM files QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY network, snapshot)
),
current_configs AS (
    SELECT *, count(*) OVER (PARTITION BY network, host) AS n_files
    FROM (SELECT * FROM files QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY network))
    QUALIFY config_id = max(config_id) OVER (PARTITION BY network, host)
)"""


def configured_interfaces_cte(name: str, lines_table: str, key: str) -> str:
    """Build CTE ``name`` that parses interfaces and properties from ``text_lines_cte`` output."""

    def parse_int_setting(keyword: str) -> str:
        return f"""arg_max(TRY_CAST(words[2] AS BIGINT), pos) FILTER (len(words) = 2
            AND words[1] = '{keyword}' AND regexp_full_match(words[2], '[0-9]{{1,9}}'))"""

    return f"""{name} AS (
        SELECT {key}, interface, admin_up AS active, admin_up,
            list_filter([primary_address], lambda it: it IS NOT NULL) || secondaries
                AS all_prefixes,
            coalesce(kbits * 1e3, speed) AS bandwidth, description, mtu, primary_address,
            {cidr("base", "length")} AS primary_network, speed, base, length
        FROM (
            SELECT *, {cidr_base("primary_address")} AS base,
                {cidr_length("primary_address")} AS length,
                coalesce(mbits * 1e6, CASE WHEN starts_with(interface, 'FastEthernet') THEN 1e8
                    WHEN starts_with(interface, 'GigabitEthernet') THEN 1e9
                    WHEN starts_with(interface, 'TenGigabitEthernet') THEN 1e10 END) AS speed
            FROM (
                SELECT {key}, array_to_string(head[2:], '') AS interface,
                    coalesce(arg_max(words[1] = 'no', pos)
                        FILTER (words IN (['shutdown'], ['no', 'shutdown'])), true) AS admin_up,
                    arg_max(prefix, pos) FILTER (len(words) = 4) AS primary_address,
                    coalesce(list(prefix ORDER BY pos)
                        FILTER (prefix IS NOT NULL AND words[5:] = ['secondary']), [])
                        AS secondaries,
                    arg_max(trim(ltrim(line, ' ')[12:], ' '), pos)
                        FILTER (words[1] = 'description' AND len(words) > 1) AS description,
                    coalesce({parse_int_setting("mtu")}, 1500) AS mtu,
                    {parse_int_setting("speed")} AS mbits, {parse_int_setting("bandwidth")} AS kbits
                FROM (
                    SELECT *, CASE WHEN words[:2] = ['ip', 'address'] AND {number("words[3]")} >= 0
                        THEN words[3] || '/' || {mask_length("words[4]")} END AS prefix
                    FROM {lines_table} WHERE head[1] = 'interface' AND len(head) > 1)
                GROUP BY ALL)))"""


CONFIGURED_INTERFACES = f"""{CONFIG_FILES},
{configured_interfaces_cte("configured", "lines", "config_id")}"""
