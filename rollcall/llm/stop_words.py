"""Stop words: function words that are frequent in prose and are not treated as names."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliary verbs in each language.
_STOP_WORDS_BY_LANGUAGE = {
    "en": """a after all an and are as at be but by can each for from had has have he her his how i if in is it its not
             of on one or she that the their then there they this to was we were what when which who will with you""",
    "de": """aber als am an auch auf aus bei das dem den der des die ein eine einer er es für hat ich im in ist mit
             nicht sich sie sind und von war wie wir zu zum""",
    "es": """al como con de del el en es la las lo los más no o para pero por que se su sus un una y""",
    "fr": """à au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas pour que qui se sont
             sur un une""",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
