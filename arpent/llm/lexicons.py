"""Seed lexicons for toxicity scoring in English, French, German and Spanish. Labelled data extends them."""

INSULTS = """
    clown creep cretin degenerate disgusting dumb dumbass fool freak idiot idiotic idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag stupid trash ugly useless vermin worthless
    abruti crétin débile idiote imbécile minable ordure stupide
    abschaum depp dumm dummkopf trottel versager vollidiot widerlich
    asqueroso escoria estúpida estúpido idiota imbécil inútil tonto
""".split()

PROFANITY = """
    ass asshole bastard bitch bullshit crap cunt damn dick fuck fucker fucking piss prick shit slut whore
    connard connasse merde putain salaud salope
    arsch arschloch scheisse scheiße schlampe wichser
    cabrón gilipollas joder mierda pendejo puta
""".split()

THREATS = """
    destroy hate hurt kill murder shoot stab strangle
    crever égorger tuer
    abstechen töten umbringen
    matar matarte muérete
""".split()

SECOND_PERSON = """
    you your yours yourself yourselves you're you’re u ur
    tu toi vous votre
    du dich dir dein deine euch
    tú usted ustedes vosotros eres
""".split()

# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
