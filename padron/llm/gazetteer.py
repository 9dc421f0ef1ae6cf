"""Words that tell names of persons and postal addresses, in English, German, Spanish and French.

The patterns are for Java's regular expressions. Names and places are found as written with capitals.
"""

from __future__ import annotations

from itertools import groupby

GIVEN_NAMES = """
Aaron Abdul Abigail Adam Adela Adrian Agnes Agustín Ahmed Aisha Alan Albert Alberto Alejandra Alejandro Alessandro Alex Alexander Alexandra
Alfred Alfredo Ali Alice Alicia Amanda Amélie Amy Ana Anders Andrea Andreas Andrés Andrew André Angela Ángela Ángel Anita Anja Anke Ann Anna Anne Annette
Anthony Antoine Anton Antonia Antonio António Arthur Arturo Aurélie Barbara Beatriz Ben Benjamin Bernard Bernd Bettina Betty Birgit Björn Bob Brandon
Brenda Brian Bruno Camille Carl Carla Carlos Carmen Carol Carolina Caroline Catalina Catherine Cecilia Céline Charles Charlotte Chloé Chris Christian
Christina Christine Christopher Claire Clara Claude Claudia Claus Concepción Cristina Cynthia Daniel Daniela David Deborah Dennis Denise Diana Diego Dieter Dirk
Dolores Dominique Donald Donna Dorothy Edgar Eduardo Edward Elena Elias Elisabeth Elizabeth Emily Emma Enrique Eric Erik Ernesto Esteban Esther Eugene
Eva Fabian Fátima Felipe Felix Fernanda Fernando Francesca Francis Francisco François Françoise Frank Franz Frederick Friedrich Fritz Gabriel Gabriela Gary
Georg George Gérard Gerhard Gloria Gonzalo Grace Greg Gregory Guillaume Guillermo Gustavo Hannah Hans Harold Harry Heather Heike Heinrich Heinz Helen Helga
Helmut Henri Henry Hugo Ian Ignacio Ines Inés Ingrid Irene Isaac Isabel Isabelle Ivan Jack Jacob Jacqueline Jacques Jaime James Jan Jane Janet Javier Jean
Jeffrey Jennifer Jens Jeremy Jérôme Jesús Jessica Jim Joachim Joan Joanna Joaquín Joe Johann Johannes John Jonas Jonathan Jorge José Joseph Joshua Josefa Juan
Juana Judith Julia Julian Julie Julien Julio Jürgen Justin Karen Karin Karl Katherine Kathleen Katrin Kelly Kenneth Kevin Klaus Kyle Lars Laura Laurent Lena
Leon Leonardo Léa Linda Lisa Louis Louise Lucas Lucía Lucy Luis Luisa Lukas Manuel Manuela Marc Marcel Marco Marcos Margaret Margarita María Maria Marie Mario
Marion Mark Markus Marta Martha Martin Martina Martín Mary Mateo Matthew Matthias Maurice Max Maximilian Megan Melissa Mercedes Mia Michael Michel Michelle Miguel
Mohamed Mohammed Monica Monika Monique Muhammad Nancy Natalie Nathalie Nathan Nicholas Nicolas Nicolás Nicole Nina Noah Norbert Olga Oliver Olivia Olivier Oscar Otto
Pablo Pamela Pascal Patricia Patrick Paul Paula Pedro Peter Petra Philip Philippe Pierre Pilar Rachel Rafael Ralf Ralph Ramón Raúl Raymond Rebecca Renate
René Ricardo Richard Robert Roberto Roger Roland Rosa Rosario Ruth Ryan Sabine Salvador Samantha Samuel Sandra Santiago Sara Sarah Scott Sebastian Sergio
Sharon Silvia Simon Sofía Sophia Sophie Stefan Stefanie Stéphane Stephanie Stephen Steven Susan Susana Susanne Suzanne Sven Sylvie Teresa Theresa Thierry Thomas
Tim Timothy Tobias Tom Tomás Torsten Ulrich Ulrike Ursula Ute Uwe Valentina Valérie Vanessa Vera Véronique Vicente Victor Víctor Vincent Virginia Walter
Werner William Wolfgang Xavier Yolanda Yves Yvonne Zoe
""".split()
# What makes a name that of a thing: it ends in one of these.
THINGS = (
    "Airport", "Award", "Bridge", "Church", "College", "Day", "Foundation", "Hall", "Hospital", "Institute", "Island", "Library", "Museum", "Park",
    "Prize", "River", "School", "Square", "Station", "Street", "University",
)

_CAPITAL = r"\p{Lu}[\p{L}'’-]*\p{Ll}(?![\p{L}\p{N}])"
_JOINED = r"(?:(?:de|del|de la|da|di|du|la|van|van der|von|zu|y|e|bin|al) )?"
_SURNAMES = rf"(?: (?:\p{{Lu}}\.|{_JOINED}{_CAPITAL})){{1,4}}"


def _any_of(words: list[str]) -> str:
    """One branch for each first letter, longer words first."""
    letters = groupby(sorted(set(words)), key=lambda w: w[0])
    return "(?:" + "|".join(f"{a}(?:{'|'.join(sorted((w[1:] for w in same), key=len, reverse=True))})" for a, same in letters) + ")"


# What announces a person: a form of address or the name of a form's field.
PERSON_INTRO = (
    r"(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Señora?|Sra?|Doña|Monsieur|Madame|Mme)\.? "
    r"|(?i:(?:sur|last|first|full|nach|vor)?[ _]?name|nombre|apellidos?|nom|prénom)\"? ?[:=] ?[\"']?)"
)
PERSON = (
    rf"(?<![\p{{L}}\p{{N}}])(?:{PERSON_INTRO}{_CAPITAL}(?:{_SURNAMES})?"
    rf"|(?=\p{{Lu}}){_any_of(GIVEN_NAMES)}(?:-\p{{Lu}}\p{{Ll}}+)?{_SURNAMES})"
)

_PLACE = rf"{_CAPITAL}(?: {_CAPITAL}){{0,2}}"
_POSTCODE = r"(?:[A-Z]{1,2}[0-9][0-9A-Z]? [0-9][A-Z]{2}|(?:[A-Z]{1,2}[ -])?[0-9]{4,5}(?:-[0-9]{4})?)(?![\p{L}\p{N}])"
_STREETS = (
    # 12 Old Mill Road
    rf"[0-9]{{1,5}}[A-Za-z]? (?:{_CAPITAL} ){{1,4}}?(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Square|Terrace|Way|Place|Close"
    r"|Crescent|Highway|Parkway)(?![\p{L}\p{N}])\.?",
    # 3 bis, rue de la Paix
    rf"[0-9]{{1,4}}(?: bis| ter)?,? (?i:rue|avenue|boulevard|place|chemin|allée|impasse|quai) (?:(?:de|du|des|la|le|les) |[dl]['’]){{0,2}}{_PLACE}",
    # Lindenstraße 5, Lange Gasse 7
    r"\p{Lu}[\p{L}-]*(?: ?[Ss]tra(?:ß|ss)e| ?[Ss]tr\.|weg|platz| ?[Gg]asse| ?[Aa]llee|damm|ufer) [0-9]{1,4} ?[a-z]?(?![\p{L}\p{N}])",
    # Calle de Alcalá, 12
    rf"(?i:calle|c/|avenida|avda\.?|plaza|paseo|carrera|camino) ?(?:(?:de|del|la|las|los|el) ){{0,2}}{_PLACE},? (?:n[.º°o]{{1,2}} ?)?[0-9]{{1,5}}(?![\p{{L}}\p{{N}}])",
)
# A street with its number, and the place where a postcode tells it.
ADDRESS = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_STREETS)})(?:(?:, ?{_PLACE}){{0,2}},?\s{_POSTCODE}(?: {_PLACE})?)?"
