from tierwright.cli import main

main()
