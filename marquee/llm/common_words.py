"""The most frequent function words of four languages, for telling prose from lists and junk."""

COMMON_WORDS = {
    "en": "the of and to a in is it that was for on are as with be by this at from or an have not he but they you his her".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son elle ou".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más o pero sus le ha me si sin".split(),
}
ALL_COMMON_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})
