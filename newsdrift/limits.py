"""Size thresholds at which jobs switch execution strategy. The result is the same with either strategy."""

# At a few words per key, this many keys produce a broadcast hash table of a few hundred megabytes.
MAX_BROADCAST_KEYS = 4_000_000

# Updates with more rows than this avoid collecting keys to the driver and locate existing rows by position.
MAX_BROADCAST_REVISIONS = 100_000

# Below this size, shuffling a table is cheaper than avoiding the shuffle.
SMALL_TABLE_BYTES = 256 * 2**20

# A lexicon or phrase dictionary is broadcast to the Python workers only if it is within both limits.
MAX_DICTIONARY_ENTRIES = 250_000
MAX_DICTIONARY_BYTES = 8 * 2**20

# Maximum number of keys in a batch for point lookups in a bucketed table.
MAX_LOOKUP_KEYS = 1_000
