from reelstar.cli import main

main()
