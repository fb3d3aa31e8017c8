"""SQL expressions to extract selectors, topics and 32-byte words from call and event payloads."""

WORD = 64
SELECTOR_LENGTH = 10
ZERO_ADDRESS = "0x" + "0" * 40

# Length of one hash in a JSON topics array, including its quotes and trailing comma.
_JSON_TOPIC_LENGTH = WORD + len('"0x",')


def ascii_substr(text: str, start: int | str, length: int | str) -> str:
    """Return a substring of ASCII text by slicing bytes, which is several times faster than counting characters."""
    return f"string(substr(binary({text}), {start}, {length}))"


def selector(call_input: str = "input") -> str:
    """Extract the method selector from a call's input. Truncated input yields a partial selector."""
    return f"substr({call_input}, 1, {SELECTOR_LENGTH})"


def complete_selector(call_input: str = "input") -> str:
    """Return the method selector, or null if the input is too short to contain one."""
    return f"IF(octet_length({call_input}) >= {SELECTOR_LENGTH}, {selector(call_input)}, NULL)"


def call_digits(call_input: str = "input") -> str:
    """Return the hex digits after the selector as binary, which unlike a string can be sliced in constant time."""
    return f"substr(binary({call_input}), {SELECTOR_LENGTH + 1})"


def data_digits(data: str = "data") -> str:
    """Return the hex digits after the ``0x`` prefix as binary."""
    return f"substr(binary({data}), 3)"


def topic_list(topics: str = "topics") -> str:
    """Parse a JSON topics array into an array of hashes. Returns an empty array for ``[]`` and null for null."""
    return f"""regexp_extract_all({topics}, '"([^"]*)"')"""


def topic_count(topics: str = "topics") -> str:
    """Count the hashes in a JSON topics array."""
    return f"(octet_length({topics}) div {_JSON_TOPIC_LENGTH})"


def topic(position: int, topics: str = "topics") -> str:
    """Return the hash at a zero-based position in a JSON topics array, or ``''`` if out of bounds.

    The array may have a space after each comma.
    """
    stride = f"IF({ascii_substr(topics, _JSON_TOPIC_LENGTH + 2, 1)} = ' ', {_JSON_TOPIC_LENGTH + 1}, {_JSON_TOPIC_LENGTH})"
    return ascii_substr(
        topics, f"3 + {position} * {stride}" if position else 3, WORD + 2
    )


def first_topic(topics: str = "topics") -> str:
    """Return the first topic (the event ID), or ``''`` if there are no topics."""
    return topic(0, topics)


def data_word(position: int, data: str = "data") -> str:
    """Return the hex digits of the payload word at a zero-based position."""
    return ascii_substr(data, 3 + WORD * position, WORD)


def data_words(data: str = "data") -> str:
    """Split a payload's hex digits into words, the last of which may be partial. Returns an empty array for null."""
    return f"regexp_extract_all(coalesce(substr({data}, 3), ''), '.{{1,{WORD}}}', 0)"


def word_address(word: str) -> str:
    """Extract the address from the last 40 hex digits of a full word or topic."""
    return f"concat('0x', {ascii_substr(word, -40, 40)})"


def is_all_zeros(digits: str) -> str:
    """Check whether a digit string is empty or all zeros. Much cheaper than trimming zeros."""
    return f"({digits} = repeat('0', octet_length({digits})))"


def unsigned_double(word: str) -> str:
    """Convert one or more hex digits, read as an unsigned integer, to the nearest double."""
    return f"""double(IF(startswith({word}, repeat('0', {WORD - 16})),
                         conv({ascii_substr(word, WORD - 16, 17)}, 16, 10), concat('0x', {word}, 'p0')))"""


def negate_word(word: str) -> str:
    """Return the two's complement of a full, non-zero word.

    Trailing zeros are unchanged. The last non-zero digit is subtracted from 16 and each preceding digit from 15.
    """
    trimmed = f"trim(TRAILING '0' FROM {word})"
    prefix = f"translate({ascii_substr(trimmed, 1, f'octet_length({trimmed}) - 1')}, '0123456789abcdef', 'fedcba9876543210')"
    last_digit = f"translate({ascii_substr(trimmed, -1, 1)}, '123456789abcdef', 'fedcba987654321')"
    return f"rpad(concat({prefix}, {last_digit}), {WORD}, '0')"


def signed_double(word: str) -> str:
    """The nearest double of one or more hex digits, read as 256-bit two's complement."""
    magnitude = f"double(concat('0x', {negate_word(word)}, 'p0'))"
    return f"IF(octet_length({word}) = {WORD} AND {word} >= '8', -{magnitude}, {unsigned_double(word)})"
