"""Default stop words. Operators accept a custom set as a parameter."""

# The most common function words in each language, in lowercase.
ENGLISH = """a an and are as at be but by can for from had has have he her his i if in is it its not of on or she that
    the their there they this to was we were which will with would you"""
FRENCH = """à au aux avec ce dans de des du elle en est et il la le les mais ne nous on ou par pas pour que qui se sur
    un une"""
GERMAN = "als auch auf aus das dem den der des die ein eine er es für im in ist mit nicht sich sie und von wird zu"
SPANISH = "a al como con de del el en es la las lo los más no o para pero por que se su sus un una y"

STOP_WORDS = frozenset(f"{ENGLISH} {FRENCH} {GERMAN} {SPANISH}".split())
